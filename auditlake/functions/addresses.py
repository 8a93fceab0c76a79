"""Column expressions for IPv4 addresses and CIDR blocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_ADDRESS = rf"{_OCTET}(?:\.{_OCTET}){{3}}"


def ipv4_to_long(address: Column) -> Column:
    """Convert an IPv4 address to its 32-bit value; null if it is invalid or has leading zeros."""
    octets = [
        F.split_part(address, F.lit("."), F.lit(part)).cast("long")
        for part in (1, 2, 3, 4)
    ]
    address_long = ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3]
    return F.when(address.rlike(rf"\A{_ADDRESS}\z"), address_long)


def cidr_prefix_length(cidr: Column) -> Column:
    """Return the prefix length of a CIDR block such as ``10.3.0.0/16``, or null if invalid."""
    is_valid = cidr.rlike(rf"\A{_ADDRESS}/(?:3[0-2]|[12]?\d)\z")
    return F.when(is_valid, F.substring_index(cidr, "/", -1).cast("int"))


def network_prefix(address: Column, prefix_length: Column) -> Column:
    """Return the leading ``prefix_length`` bits of a numeric address, which identify its subnet."""
    return F.call_function("shiftright", address, 32 - prefix_length)
