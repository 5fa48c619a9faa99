"""Column functions for IP addresses, protocols and ports. All tolerate null or malformed input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, get, lit, split, when

from wireloom.functions.columns import ColumnOrName, as_column

TCP = 6
# Destination ports of common internal services, which have a higher probe rate threshold.
INTERNAL_PORTS = (80, 443, 6, 17)

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
IPV4_PATTERN = rf"\A{_OCTET}(?:[.]{_OCTET}){{3}}\z"
# 10/8, 172.16/12 and 192.168/16; octets may be zero-padded to three digits.
PRIVATE_PATTERN = rf"\A(?:0?10[.]{_OCTET}|172[.]0?(?:1[6-9]|2[0-9]|3[01])|192[.]168)(?:[.]{_OCTET}){{2}}\z"


def is_ipv4(address: ColumnOrName) -> Column:
    return coalesce(as_column(address).rlike(IPV4_PATTERN), lit(False))


def is_private(address: ColumnOrName) -> Column:
    return coalesce(as_column(address).rlike(PRIVATE_PATTERN), lit(False))


def _octets(address: ColumnOrName) -> list[Column]:
    parts = split(address, "[.]")
    return [get(parts, index).try_cast("bigint") for index in range(4)]


def address_number(address: ColumnOrName) -> Column:
    """Convert an IPv4 address to its unsigned 32-bit value; return null for any other input."""
    a, b, c, d = _octets(address)
    return when(is_ipv4(address), ((a * 256 + b) * 256 + c) * 256 + d)


def address_zone(address: ColumnOrName) -> Column:
    """Return the /24 subnet of a private address, ``outside`` for other IPv4, else ``other``."""
    prefix_octets = [octet.cast("string") for octet in _octets(address)[:3]]
    subnet = concat_ws(".", *prefix_octets, lit("0/24"))
    return (
        when(is_private(address), subnet)
        .when(is_ipv4(address), "outside")
        .otherwise("other")
    )


def protocol_name(number: ColumnOrName) -> Column:
    """Return ``tcp`` for protocol 6, else ``udp``. The counter tables support only these two."""
    return when(as_column(number) == TCP, "tcp").otherwise("udp")


def port_class(
    port: ColumnOrName, internal_ports: Sequence[int] = INTERNAL_PORTS
) -> Column:
    return when(as_column(port).isin(*internal_ports), "internal").otherwise("external")
