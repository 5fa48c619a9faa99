"""The three detection engines: intrusion (IDS), virus (VDS) and web application firewall (WAF)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from wireloom.functions.alert_classes import ClassRule, ids_class, vds_class, waf_class
from wireloom.sources.fields import (
    INTEGER,
    PROTOCOL,
    SECTION,
    TEXT,
    TEXT_LIST,
    TIME,
    Field,
)


@dataclass(frozen=True)
class Engine:
    """Message schema and target tables for a detection engine.

    ``stored_fields`` are written to the alert table; ``other_fields`` are used by job logic or
    reports. ``task_tables`` maps each tag for reprocessed historical captures to the table that
    receives those alerts instead of ``table``.
    """

    name: str
    topics: Sequence[str]
    classify: ClassRule
    table: str
    task_tables: Mapping[str, str]
    stored_fields: Mapping[str, Field]
    other_fields: Mapping[str, Field]

    @property
    def fields(self) -> dict[str, Field]:
        return {**self.stored_fields, **self.other_fields}

    @property
    def table_names(self) -> list[str]:
        return [self.table, *self.task_tables.values()]

    @property
    def sends_connection(self) -> bool:
        """Whether each alert is nested in the connection record that triggered it."""
        return "has_alert" in self.other_fields


def _build_geo_fields(prefix: str, path: str) -> dict[str, Field]:
    keys = {
        "country": "Country",
        "province": "Province",
        "longitude": "Lng",
        "latitude": "Lat",
    }
    return {
        f"{prefix}_{name}": Field(f"{path}.{key}", TEXT) for name, key in keys.items()
    }


_TIME_FIELDS = {"alert_time": Field("Time", TIME), "sent_time": Field("Time", INTEGER)}
_CONNECTION_FIELDS = {
    "src_ip": Field("Conn.Sip", TEXT),
    "dest_ip": Field("Conn.Dip", TEXT),
    "src_port": Field("Conn.Sport", INTEGER),
    "dest_port": Field("Conn.Dport", INTEGER),
    "proto": Field("Conn.Proto", PROTOCOL),
}
_CONNECTION_GEO_FIELDS = _build_geo_fields("src", "Conn.SipInfo") | _build_geo_fields(
    "dest", "Conn.DipInfo"
)
_ENVELOPE_FIELDS = {
    **_TIME_FIELDS,
    "has_alert": Field("Alert", SECTION),
    "tag": Field("Offline_Tag", TEXT),
    "task_id": Field("Task_Id", TEXT),
    "sent_proto": Field("Conn.Proto", INTEGER),
}

IDS = Engine(
    name="IDS",
    topics=("ids-alert",),
    classify=ids_class,
    table="alert_ids",
    task_tables={},
    stored_fields={
        "attack_type": Field("Attack_type", TEXT),
        "sensor": Field("Engine", TEXT),
        "details": Field("Details", TEXT),
        "severity": Field("Severity", INTEGER),
        "src_ip": Field("Src_ip", TEXT),
        "dest_ip": Field("Dest_ip", TEXT),
        "src_port": Field("Src_port", INTEGER),
        "dest_port": Field("Dest_port", INTEGER),
        "proto": Field("Proto", PROTOCOL),
        **_build_geo_fields("src", "Src_ip_info"),
        **_build_geo_fields("dest", "Dest_ip_info"),
    },
    other_fields={
        **_TIME_FIELDS,
        "sent_class": Field("Vendor_type", TEXT),
        "sent_proto": Field("Proto", INTEGER),
        "title": Field("Details", TEXT),
    },
)

VDS = Engine(
    name="VDS",
    topics=("vds-alert",),
    classify=vds_class,
    table="alert_vds",
    task_tables={"offline": "alert_vds_offline"},
    stored_fields={
        "threatname": Field("Alert.Threatname", TEXT),
        "local_threatname": Field("Alert.Local_threatname", TEXT),
        "local_vtype": Field("Alert.Local_vtype", TEXT),
        "local_platfrom": Field("Alert.Local_platfrom", TEXT),
        "local_vname": Field("Alert.Local_vname", TEXT),
        "local_extent": Field("Alert.Local_extent", TEXT),
        "local_enginetype": Field("Alert.Local_enginetype", TEXT),
        "local_logtype": Field("Alert.Local_logtype", TEXT),
        "local_engineip": Field("Alert.Local_engineip", TEXT),
        **_CONNECTION_FIELDS,
        "app_file": Field("App.File", TEXT),
        "http_url": Field("Http.Url", TEXT),
        **_CONNECTION_GEO_FIELDS,
    },
    other_fields={
        **_ENVELOPE_FIELDS,
        "sent_class": Field("Alert.Local_vtype", TEXT),
        "title": Field("Alert.Threatname", TEXT),
        "signature": Field("App.FileLocation.Signature", TEXT),
    },
)

WAF = Engine(
    name="WAF",
    topics=("waf-alert",),
    classify=waf_class,
    table="alert_waf",
    task_tables={"offline": "alert_waf_offline", "rule": "alert_waf_offline_rule"},
    stored_fields={
        "tags": Field("Alert.Tags", TEXT_LIST),
        "severity": Field("Alert.Severity", INTEGER),
        "hostname": Field("Alert.Hostname", TEXT),
        "rev": Field("Alert.Rev", TEXT),
        "uri": Field("Alert.Uri", TEXT),
        "maturity": Field("Alert.Maturity", INTEGER),
        "version": Field("Alert.Version", TEXT),
        "msg": Field("Alert.Msg", TEXT),
        "client": Field("Alert.Client", TEXT),
        "ref": Field("Alert.Ref", TEXT),
        "unique_id": Field("Alert.Unique_id", TEXT),
        "accuracy": Field("Alert.Accuracy", INTEGER),
        "rule_data": Field("Alert.Rule.Data", TEXT),
        "rule_line": Field("Alert.Rule.Line", INTEGER),
        "rule_ver": Field("Alert.Rule.Ver", TEXT),
        "rule_id": Field("Alert.Rule.Id", INTEGER),
        "rule_file": Field("Alert.Rule.File", TEXT),
        **_CONNECTION_FIELDS,
        "request": Field("Http.Request", TEXT),
        "response": Field("Http.Response", TEXT),
        **_CONNECTION_GEO_FIELDS,
    },
    other_fields={
        **_ENVELOPE_FIELDS,
        "sent_class": Field("Alert.Attack", TEXT),
        "title": Field("Alert.Msg", TEXT),
    },
)

ENGINES = (IDS, VDS, WAF)
ALERT_TABLE_NAMES = tuple(name for engine in ENGINES for name in engine.table_names)
