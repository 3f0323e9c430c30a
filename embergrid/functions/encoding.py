"""Transport encodings: base64 for delivery records, percent-encoding for object keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_base64(data: Column) -> Column:
    """Check whether a string is padded base64 without line breaks."""
    return data.rlike(r"^[A-Za-z0-9+/]*+={0,2}\z") & (F.octet_length(data) % 4 == 0)


def decode_base64_text(data: Column) -> Column:
    """Decode padded base64 to text, returning null for invalid base64 or UTF-8."""
    return F.try_validate_utf8(F.unbase64(F.when(is_base64(data), data)).cast("string"))


def encode_base64_text(text: Column) -> Column:
    """Encode UTF-8 text as base64, removing the line breaks that Spark inserts."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"), F.lit(""))


def percent_decode(key: Column) -> Column:
    """Percent-decode once, preserving ``+`` and malformed escapes. Each invalid byte becomes U+FFFD."""
    escaped = F.regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25")
    escaped = F.replace(escaped, F.lit("+"), F.lit("%2B"))
    # The JVM would otherwise replace all three bytes of an encoded surrogate with a single U+FFFD.
    escaped = F.regexp_replace(escaped, "%[Ee][Dd](?=%[ABab])", "%FF")
    return F.url_decode(escaped)
