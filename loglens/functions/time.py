"""Event-time parsing.

Services write event times in several shapes.  An event time is accepted when,
after trimming surrounding white space, it is ``yyyy-MM-dd`` optionally followed
by ``T`` or one space and ``HH:mm:ss`` with an optional 1 to 6 digit fraction,
then optionally ``Z`` or ``+HH:MM`` / ``-HH:MM``.  An offset converts to UTC, no
zone means UTC and a date alone means midnight.  Anything else (impossible dates,
epoch digits, other layouts) is NULL.  Parsing never raises, so it is safe under
ANSI mode.

One anchored regular expression checks the layout; accepted text is then
completed to carry a time and a zone and handed to Spark's native string to
timestamp conversion, which rejects impossible dates and times.  Once the
layout has matched, a time is present exactly when the text has at least 19
characters, and a ``+HH:MM`` / ``-HH:MM`` zone exactly when the sixth character
from the end is a sign in a text of at least 16 characters (the date's own
dashes are further left), so those tests are plain character checks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed around an event time: space, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"
# Accepted event-time layout: date, optional time with fraction, optional zone.
EVENT_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)?(?:Z|[+-]\d{2}:\d{2})?$"
)


def event_time(col: Column) -> Column:
    """Parse an event-time string into a timestamp (an instant), or NULL."""
    text = F.btrim(col, F.lit(WHITE_SPACE))
    size = F.length(text)
    zoned = text.endswith("Z") | (
        (size >= 16) & F.substring(text, -6, 1).isin("+", "-")
    )
    clocked = size >= 19
    day = F.substring(text, 1, 10)
    complete = (
        F.when(clocked & zoned, text)
        .when(clocked, F.concat(text, F.lit("Z")))
        .when(zoned, F.concat(day, F.lit("T00:00:00"), F.substring(text, 11, 6)))
        .otherwise(F.concat(day, F.lit("T00:00:00Z")))
    )
    return F.when(text.rlike(EVENT_TIME_PATTERN), complete.try_cast("timestamp"))


def event_date(ts: Column) -> Column:
    """Calendar date of a timestamp as ``yyyy-MM-dd`` text (session zone, UTC in jobs)."""
    return F.date_format(ts, "yyyy-MM-dd")


def event_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23 (session zone, UTC in jobs)."""
    return F.hour(ts).cast("int")
