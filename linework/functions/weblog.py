"""Fields of web-server access-log lines (Common and Combined Log Format).

Two readings are offered:

* the *field* reading of the counting jobs: drop trailing whitespace, split
  at every single whitespace character (adjacent ones give empty fields) and
  take fields by position; fewer than seven fields make a line malformed;
* the *strict* reading of :func:`parse_request`, which accepts only lines
  that follow the log format exactly and returns typed values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, LF, vertical tab, form feed and CR.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"
_TRAILING_WHITESPACE = WHITESPACE_CLASS + r"+\z"


def epoch_ntz() -> Column:
    """1970-01-01 00:00 as ``TIMESTAMP_NTZ``, built from text so no time zone applies."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


_WHITESPACE_CHARS = [" ", "\t", "\n", "\x0b", "\f", "\r"]


def rstrip_whitespace(line: Column) -> Column:
    """``line`` without trailing whitespace.

    Most lines end in a visible character, so the regular expression only
    runs on lines whose last character is whitespace.
    """
    ends_blank = F.substring(line, -1, 1).isin(*_WHITESPACE_CHARS)
    return F.when(ends_blank, F.regexp_replace(line, F.lit(_TRAILING_WHITESPACE), F.lit(""))).otherwise(line)


def log_fields(line: Column, keep: int = 7) -> Column:
    """The first ``keep`` whitespace-separated fields of a log line.

    The split is limited to ``keep + 1`` pieces so a long referer or agent is
    never cut into pieces nobody reads.
    """
    return F.split(rstrip_whitespace(line), WHITESPACE_CLASS, keep + 1)


def request_path(line: Column) -> Column:
    """Seventh field cut before its first '?'; NULL when the line is malformed."""
    target = F.get(log_fields(line), 6)
    return F.substring_index(target, "?", 1)


def client_host(line: Column) -> Column:
    """First field of a line that has at least seven fields, else NULL."""
    fields = log_fields(line)
    return F.when(F.size(fields) >= 7, F.get(fields, 0))


# English month abbreviations, in calendar order.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# A well-formed line is, after trailing whitespace is dropped:
#   host ident user [dd/Mon/yyyy:HH:MM:SS +zzzz] "method target protocol" status bytes[ rest]
# The first ten space-separated fields (the "head") carry everything that is
# checked; the rest of the line, after a space, may be anything.
# The pattern knows the length of months and which years are leap years, so that no date has
# to be parsed to tell whether it exists.  Zone offsets go up to 18 hours.
_DATE = (
    r"(?:(?:(?:0[1-9]|1[0-9]|2[0-8])/(?:" + "|".join(MONTHS) + r")"
    r"|(?:29|30)/(?:" + "|".join(m for m in MONTHS if m != "Feb") + r")"
    r"|31/(?:Jan|Mar|May|Jul|Aug|Oct|Dec))/[0-9]{4}"
    r"|29/Feb/(?:[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00))"
)
STRICT_HEAD = (
    r"(?s)\A[^\s]+ [^\s]+ [^\s]+ "
    r"\[" + _DATE + r":(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)\] "
    r"\"[^ ]+ [^ ]+ [^ ]+\" [0-9]{3} (?:[0-9]+|-)\z"
)


def request_head(line: Column) -> Column:
    """The first ten space-separated fields of a log line without its trailing whitespace.

    Whether a line is well-formed depends on its head alone;
    testing the head instead of the whole line keeps long referers and
    agents out of the regular expression.
    """
    return F.substring_index(rstrip_whitespace(line), " ", 10)


def referring_site(line: Column) -> Column:
    """The site in the referrer of a well-formed line: what lies between its first '://' and the next '/'.

    Empty if the head isn't followed by a quoted referrer, or that has no '://'.
    """
    rest = F.substr(line, F.length(request_head(line)) + 1)
    referrer = F.regexp_extract(rest, r'\A "([^"]*)"', 1)
    after = F.substr(referrer, F.instr(referrer, "://") + 3)
    return F.when(F.instr(referrer, "://") > 0, F.substring_index(after, "/", 1)).otherwise("")


def _stamp(head: Column) -> Column:
    """The instant written between the brackets; NULL if there is no such date or time."""
    stamp = F.substring(head, F.instr(head, "[") + 1, 26)
    return F.try_to_timestamp(stamp, F.lit("dd/MMM/yyyy:HH:mm:ss Z"))


def is_well_formed(head: Column) -> Column:
    """True for a head (see :func:`request_head`) in log format that names an existing time."""
    return head.rlike(STRICT_HEAD)


def request_fields(head: Column) -> list[Column]:
    """Typed request fields of a well-formed head (see :func:`is_well_formed`).

    The pattern guarantees single spaces between the ten fields, so each is
    cut out by its position with ``substring_index``, which works on the
    UTF-8 bytes directly; a job may evaluate these expressions several times
    per row (a filter on ``logged_at`` repeats them), so they stay cheap.
    ``logged_at`` is the written local time minus its zone offset, as a
    ``TIMESTAMP_NTZ`` holding UTC wall-clock time.
    """

    def field(k: int) -> Column:
        return F.substring_index(F.substring_index(head, " ", k + 1), " ", -1)

    # "dd/Mon/yyyy:HH:MM:SS +hhmm" parsed to an instant (month names in
    # English), then written as UTC wall-clock time.  Kept as one small
    # expression: filters on logged_at inline it, and whole-stage code for a
    # large inlined expression can exceed what the JIT compiles.
    logged_at = F.timestamp_add("MICROSECOND", F.unix_micros(_stamp(head)), epoch_ntz())
    target = field(6)
    protocol = field(7)          # protocol"
    byte_text = F.substring_index(head, " ", -1)
    return [
        F.substring_index(head, " ", 1).alias("host"),
        logged_at.alias("logged_at"),
        F.substr(field(5), F.lit(2)).alias("method"),
        target.alias("target"),
        F.substring_index(target, "?", 1).alias("path"),
        F.substring(protocol, F.lit(1), F.length(protocol) - 1).alias("protocol"),
        field(8).try_cast("int").alias("status"),
        F.when(byte_text != "-", byte_text.try_cast("bigint")).alias("bytes"),
    ]


def hour_start(ts: Column) -> Column:
    """A ``TIMESTAMP_NTZ`` truncated to its hour, independent of the session time zone.

    (``date_trunc`` would turn the value into a session-zone ``TIMESTAMP``.)
    """
    epoch = epoch_ntz()
    into_hour = F.pmod(F.timestamp_diff("MICROSECOND", epoch, ts), F.lit(3_600_000_000))
    return F.timestamp_add("MICROSECOND", -into_hour, ts)


REQUEST_FIELDS = ["host", "logged_at", "method", "target", "path", "protocol", "status", "bytes"]


def parse_request(line: Column) -> Column:
    """Struct of the typed request fields, or NULL for a line that is not well-formed.

    Convenient for a single column; DataFrame jobs use
    :func:`linework.operators.weblogs.parse_access_log`, which tests the
    pattern once per row in a filter and then cuts the fields.
    """
    head = request_head(line)
    return F.when(is_well_formed(head), F.struct(*request_fields(head)))
