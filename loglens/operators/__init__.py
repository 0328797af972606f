"""Lazy DataFrame operators for service request logs."""
