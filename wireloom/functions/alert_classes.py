"""Alert classification rules for each detection engine."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lower

from wireloom.functions.columns import ColumnOrName, translate

OTHER = "other"


@dataclass(frozen=True)
class ClassRule:
    """Maps an engine's raw class names to canonical ones; unknown names map to ``other``."""

    names: Mapping[str, str]
    ignore_case: bool = False

    @property
    def classes(self) -> list[str]:
        """All classes, in the column order of the daily counter table."""
        return [*dict.fromkeys(self.names.values()), OTHER]

    def __call__(self, sent: ColumnOrName) -> Column:
        return translate(lower(sent) if self.ignore_case else sent, self.names, OTHER)


# Attack categories reported by the IDS sensors.
ids_class = ClassRule(
    {
        "Privilege-Gain": "privilege_gain",
        "DDos": "ddos",
        "Information-Leak": "information_leak",
        "Web-Attack": "web_attack",
        "Application-Attack": "application_attack",
        "CandC": "candc",
        "Malware": "malware",
        "Misc-Attack": "misc_attack",
    }
)

# Malware types reported by the virus detection engine.
_MALWARE_KINDS = (
    "backdoor",
    "trojan",
    "risktool",
    "spyware",
    "malware",
    "virus",
    "worm",
    "joke",
    "adware",
    "hacktool",
    "exploit",
)
vds_class = ClassRule({kind: kind for kind in _MALWARE_KINDS}, ignore_case=True)

# WAF attack tags. The misspelling "scaning" matches the stored tables.
waf_class = ClassRule(
    {
        "attack-disclosure": "disclosure",
        "attack-dos": "ddos",
        "attack-reputation-ip": "reputation_ip",
        "attack-lfi": "lfi",
        "attack-sqli": "sqli",
        "attack-xss": "xss",
        "attack-injection-php": "injection_php",
        "attack-generic": "generic",
        "attack-rce": "rce",
        "attack-protocol": "protocol",
        "attack-rfi": "rfi",
        "attack-fixation": "fixation",
        "attack-reputation-scanner": "scaning",
        "attack-reputation-scripting": "scaning",
        "attack-reputation-crawler": "scaning",
    }
)
