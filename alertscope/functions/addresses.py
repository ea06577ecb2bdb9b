"""Internet addresses as fixed-length hexadecimal text, whatever their spelling, and networks as text.

An IPv4 address has 8 digits and an IPv6 address 32, so a network is known by
its first digits and a group-by on these finds all addresses inside it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertscope.functions.text import trimmed

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"


def _hex_of_ipv4(text: Column) -> Column:
    """8 hexadecimal digits of four decimal numbers."""
    return F.lower(F.array_join(F.transform(F.split(text, r"\."), lambda part: F.lpad(F.hex(part.cast("int")), 2, "0")), ""))


def address_digits(ip: Column | str) -> Column:
    """The address in hexadecimal, or NULL if it is none. Blanks around it don't count; a zone (`%eth0`) isn't allowed."""
    text = F.lower(trimmed(ip))
    # An IPv6 address may end in an IPv4 address, which stands for its last two groups.
    tail = _hex_of_ipv4(F.regexp_extract(text, f"^.*:({IPV4})$", 1))
    groups_only = F.when(text.rlike(f"^.*:{IPV4}$"), F.concat(F.regexp_replace(text, f"{IPV4}$", ""), F.substring(tail, 1, 4), F.lit(":"), F.substring(tail, 5, 4))).otherwise(text)
    # `::` stands for all groups that are missing.
    halves = F.transform(F.split(groups_only, "::"), lambda half: F.when(half == "", F.array().cast("array<string>")).otherwise(F.split(half, ":")))
    groups = F.flatten(halves)
    missing = 8 - F.size(groups)
    whole = ((F.size(halves) == 1) & (missing == 0)) | ((F.size(halves) == 2) & (missing > 0))
    proper = whole & F.forall(groups, lambda group: group.rlike("^[0-9a-f]{1,4}$"))
    filled = F.concat(halves[0], F.array_repeat(F.lit("0"), missing), F.coalesce(F.try_element_at(halves, F.lit(2)), F.array().cast("array<string>")))
    ipv6 = F.array_join(F.transform(filled, lambda group: F.lpad(group, 4, "0")), "")
    return F.when(text.rlike(f"^{IPV4}$"), _hex_of_ipv4(text)).when(text.contains(":") & proper, ipv6)


def network_text(digits: Column | str, bits: Column | str, version: Column | str) -> Column:
    """A network as its first address, a slash and its length; `digits` are its first `bits` / 4 digits, `version` is 4 or 6."""
    digits, version = (F.col(c) if isinstance(c, str) else c for c in (digits, version))
    parts = lambda length, size: [F.substring(F.rpad(digits, length, "0"), 1 + i, size) for i in range(0, length, size)]
    ipv4 = F.concat_ws(".", *(F.conv(part, 16, 10) for part in parts(8, 2)))
    groups = F.concat_ws(":", *(F.regexp_replace(part, "^0{1,3}", "") for part in parts(32, 4)))

    def shortened(address: Column) -> Column:
        """The longest run of zero groups left out, the first one of equals."""
        runs = (f"^(.*?)(?:^|:)0(?::0){{{run - 1}}}(?::|$)" for run in range(8, 1, -1))
        return F.coalesce(*(F.when(address.rlike(run), F.regexp_replace(address, run, "$1::")) for run in runs), address)

    # The function sees the address as one value; written out, it would be spelled anew for each length of run.
    ipv6 = F.transform(F.array(groups), shortened)[0]
    return F.concat(F.when(version == 4, ipv4).otherwise(ipv6), F.lit("/"), bits)
