"""Web server access logs in combined format.

``client ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "method target protocol"
status bytes "referrer" "agent"``, fields separated by single spaces.  A
field written as '-' is null (ident, user, bytes, referrer, agent).  The
time keeps its instant: the zone offset is applied, so 12:00 +0200 is 10:00
UTC.  Target text is kept as written (not decoded).

Parsing costs one regular-expression pass per line: the match rewrites the
line into its fields joined by a separator character, which is then split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# The quoted fields match possessively: without backtracking, their length costs no stack.
LINE_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) (\S+)" ([0-9]+) ([0-9]+|-) '
    r'"((?:[^"\\]|\\.)*+)" "((?:[^"\\]|\\.)*+)"\z'
)
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
FIELDS = ("client_ip", "ident", "auth_user", "time", "method", "target", "protocol", "status", "bytes",
          "referrer", "user_agent")
_SEP = "\u001f"


def _fields(line: Column) -> Column:
    """Array of the 11 raw fields, or a shorter array when the line does not match."""
    joined = F.regexp_replace(line, LINE_PATTERN, _SEP.join(f"${i}" for i in range(1, 12)))
    fast = F.split(joined, _SEP)
    # a line that already holds the separator character takes the slow path
    slow = F.array(*[F.regexp_extract(line, LINE_PATTERN, i) for i in range(1, 12)])
    slow = F.when(line.rlike(LINE_PATTERN), slow).otherwise(F.array())
    return F.when(line.contains(_SEP), slow).otherwise(fast)


def _dash_null(c: Column) -> Column:
    return F.when(c != "-", c)


def parse_access_lines(df: DataFrame, line: str = "line", out: str = "request") -> DataFrame:
    """Add ``out``: a struct of the typed request fields plus ``parsed``.

    ``parsed`` is false for lines that do not parse; their fields are null.
    The regular expression runs once per line (separate projections; see
    ``rivulet.functions.decode`` on filtering the result).
    """
    f = F.col("__acc_f")
    d = df.withColumn("__acc_f", _fields(F.coalesce(F.col(line), F.lit(""))))
    d = (d.withColumn("__acc_ts", F.try_to_timestamp(F.get(f, 3), F.lit(TIME_FORMAT)))
         .withColumn("__acc_status", F.get(f, 7).try_cast("int"))
         .withColumn("__acc_bytes", F.when(F.get(f, 8) != "-", F.get(f, 8).try_cast("long"))))
    ok = F.coalesce(
        (F.size(f) == 11) & F.col("__acc_ts").isNotNull() & F.col("__acc_status").isNotNull()
        & ((F.get(f, 8) == "-") | F.col("__acc_bytes").isNotNull()),
        F.lit(False),
    )
    d = d.withColumn("__acc_ok", ok)
    typed = {
        "client_ip": F.get(f, 0), "ident": _dash_null(F.get(f, 1)), "auth_user": _dash_null(F.get(f, 2)),
        "ts": F.col("__acc_ts"), "method": F.get(f, 4), "target": F.get(f, 5), "protocol": F.get(f, 6),
        "status": F.col("__acc_status"), "bytes": F.col("__acc_bytes"), "referrer": _dash_null(F.get(f, 9)),
        "user_agent": _dash_null(F.get(f, 10)),
    }
    ok_col = F.col("__acc_ok")
    result = F.struct(*[F.when(ok_col, e).alias(n) for n, e in typed.items()], ok_col.alias("parsed"))
    return d.withColumn(out, result).drop("__acc_f", "__acc_ts", "__acc_status", "__acc_bytes", "__acc_ok")


def path_of(target: Column) -> Column:
    """Request path: the target up to, not including, the first '?'."""
    return F.substring_index(target, "?", 1)
