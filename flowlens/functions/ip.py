"""Dotted IPv4 text and 32-bit address numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OCTET = r"(\d{1,3})"
DOTTED_PATTERN = rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}\z"


def ip_to_number(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d, or NULL unless the text is four decimal octets 0-255."""
    octets = [F.regexp_extract(ip, DOTTED_PATTERN, i).cast("long") for i in range(1, 5)]
    valid = ip.rlike(DOTTED_PATTERN)
    for octet in octets:
        valid = valid & (octet <= 255)
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(valid, number)


def number_to_ip(number: Column) -> Column:
    """Dotted form of an address number; each octet is masked to 8 bits."""
    parts = [F.shiftright(number, shift).bitwiseAND(255).cast("string") for shift in (24, 16, 8, 0)]
    return F.when(number.isNotNull(), F.concat_ws(".", *parts))
