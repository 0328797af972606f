"""Job runners: each reads stored tables from a folder, runs operators and
returns a DataFrame; jobs that store results also write them."""
