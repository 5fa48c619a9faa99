"""Sensor field definitions: the JSON path of each field and how it is parsed."""

import enum
from dataclasses import dataclass


class FieldKind(enum.Enum):
    """How a JSON value is parsed. Absent, null, empty and wrongly typed values are *missing*."""

    TEXT = enum.auto()
    INTEGER = enum.auto()
    COUNT = enum.auto()  # an integer that defaults to 0 when missing
    FLAG = enum.auto()  # true/false or 1/0, parsed as 1/0
    TIME = enum.auto()  # parsed as epoch seconds
    PROTOCOL = enum.auto()  # a protocol number, mapped to tcp or udp
    TEXT_LIST = enum.auto()
    SECTION = enum.auto()  # true if the value is an object


TEXT, INTEGER, COUNT, FLAG, TIME, PROTOCOL, TEXT_LIST, SECTION = FieldKind


@dataclass(frozen=True)
class Field:
    path: str
    kind: FieldKind

    @property
    def keys(self) -> list[str]:
        return self.path.split(".")


# Nested objects reused across a record: JSON key -> (column name suffix, kind).
GEO = {
    "Country": ("country", TEXT),
    "Province": ("province", TEXT),
    "Organization": ("org", TEXT),
    "Network": ("network", TEXT),
    "Lng": ("lng", TEXT),
    "Lat": ("lat", TEXT),
    "TimeZone": ("timezone", TEXT),
    "UTC": ("utc", TEXT),
    "RegionalismCode": ("regioncode", TEXT),
    "PhoneCode": ("phonecode", TEXT),
    "CountryCode": ("countrycode", TEXT),
    "ContinentCode": ("continentcode", TEXT),
}
_CAPTURE_LOCATION = {
    "File": ("file", TEXT),
    "Offset": ("ofst", INTEGER),
    "Size": ("size", INTEGER),
    "Signature": ("sgnt", TEXT),
}
_VOLUME = {
    "FlowUp": ("flup", INTEGER),
    "FlowDown": ("fld", INTEGER),
    "PktUp": ("pktup", INTEGER),
    "PktDown": ("pktd", INTEGER),
    "IpFragUp": ("ipfragup", INTEGER),
    "IpFragDown": ("ipfragd", INTEGER),
}
_VERIFICATION = {
    "Verfy": ("vfy", FLAG),
    "VerfyFailedDesc": ("vfyflddsc", TEXT),
    "VerfyFailedIdx": ("vfyfldidx", INTEGER),
}
_CERTIFICATE = {
    "Version": ("ver", INTEGER),
    "SerialNumber": ("srlnum", TEXT),
    "NotBefore": ("nbef", INTEGER),
    "NotAfter": ("naft", INTEGER),
    "KeyUsage": ("kusg", INTEGER),
    "CountryName": ("cntrnam", TEXT),
    "OrganizationName": ("ognznam", TEXT),
    "OrganizationUnitName": ("ognzunam", TEXT),
    "CommonName": ("comnnam", TEXT),
}
_CERTIFICATE_LOCATION = {
    "DbName": ("dbnam", TEXT),
    "TableName": ("tbnam", TEXT),
    "Signature": ("sgnt", TEXT),
}


def _section_fields(
    path: str, prefix: str, /, **field_specs: tuple[str, FieldKind]
) -> dict[str, Field]:
    return {
        prefix + suffix: Field(f"{path}.{key}" if path else key, kind)
        for key, (suffix, kind) in field_specs.items()
    }


# Columns of the flattened connection record. JSON keys match the sensors' spelling, and column
# names match the stored tables.
FLAT_FIELDS: dict[str, Field] = {
    **_section_fields(
        "",
        "",
        Id=("xdr_id", INTEGER),
        Ipv4=("ipv4", FLAG),
        Class=("class", INTEGER),
        Type=("type", INTEGER),
        Time=("time", TIME),
        Vendor=("vendor", TEXT),
        Xdr_Details=("xdr_details", TEXT),
        Offline_Tag=("offline_tag", TEXT),
        Task_Id=("task_id", TEXT),
    ),
    **_section_fields(
        "Conn",
        "conn_",
        Sport=("sport", INTEGER),
        Dport=("dport", INTEGER),
        Proto=("proto", PROTOCOL),
        Sip=("sip", TEXT),
        Dip=("dip", TEXT),
    ),
    **_section_fields("Conn.SipInfo", "conn_s", **GEO),
    **_section_fields("Conn.DipInfo", "conn_d", **GEO),
    **_section_fields("ConnSt", "cst_", **_VOLUME),
    **_section_fields("ConnTime", "ctime_", Start=("start", TIME), End=("end", TIME)),
    **_section_fields("ConnEx", "cex_", Over=("over", FLAG), Dir=("dir", FLAG)),
    **_section_fields(
        "ServSt",
        "sst_",
        **_VOLUME,
        TcpDisorderUp=("tcpdsodup", INTEGER),
        TcpDisorderDown=("tcpdsodd", INTEGER),
        TcpRetranUp=("tcpretrup", INTEGER),
        TcpRetranDown=("tcpretrd", INTEGER),
    ),
    **_section_fields(
        "Tcp",
        "tcp_",
        DisorderUp=("dsodup", INTEGER),
        DisorderDown=("dsodd", INTEGER),
        RetranUp=("retranup", INTEGER),
        RetranDown=("retrand", INTEGER),
        SynAckDelay=("synackdly", INTEGER),
        AckDelay=("ackdelay", INTEGER),
        ReportFlag=("rportflag", INTEGER),
        CloseReason=("clsresn", INTEGER),
        FirstRequestDelay=("fstreqdly", INTEGER),
        FirstResponseDelay=("fstrepdly", INTEGER),
        Window=("window", INTEGER),
        Mss=("mss", INTEGER),
        SynCount=("syncount", INTEGER),
        SynAckCount=("synackcont", INTEGER),
        AckCount=("ackcount", INTEGER),
        SessionOK=("sesionok", FLAG),
        Handshake12=("hndshk12", FLAG),
        Handshake23=("hndshk23", FLAG),
        Open=("open", INTEGER),
        Close=("close", INTEGER),
    ),
    **_section_fields(
        "Http",
        "http_",
        Host=("host", TEXT),
        Url=("url", TEXT),
        XonlineHost=("xolhost", TEXT),
        UserAgent=("usragnt", TEXT),
        ContentType=("cnttype", TEXT),
        Refer=("refer", TEXT),
        Cookie=("cookie", TEXT),
        Location=("loction", TEXT),
        Request=("request", TEXT),
        Response=("response", TEXT),
        RequestTime=("reqtime", INTEGER),
        FirstResponseTime=("fstrsptm", INTEGER),
        LastContentTime=("lstcnttm", INTEGER),
        ServTime=("servtime", INTEGER),
        ContentLen=("cntntlen", INTEGER),
        StateCode=("statcode", INTEGER),
        Method=("method", INTEGER),
        Version=("version", INTEGER),
        HeadFlag=("headflag", FLAG),
        ServFlag=("servflag", INTEGER),
        RequestFlag=("reqflag", FLAG),
        Browser=("browser", INTEGER),
        Portal=("portal", INTEGER),
    ),
    **_section_fields("Http.RequestLocation", "http_reql", **_CAPTURE_LOCATION),
    **_section_fields("Http.ResponseLocation", "http_rspl", **_CAPTURE_LOCATION),
    **_section_fields("Http.HostIpInfo", "http_", **GEO),
    **_section_fields(
        "Sip",
        "sip_",
        CallingNo=("callingno", TEXT),
        CalledNo=("calledno", TEXT),
        SessionId=("sessionid", TEXT),
        CallDir=("calldir", INTEGER),
        CallType=("calltype", INTEGER),
        HangupReason=("hngupresn", INTEGER),
        SignalType=("signaltype", INTEGER),
        StreamCount=("strmcount", INTEGER),
        Malloc=("malloc", FLAG),
        Bye=("bye", FLAG),
        Invite=("invite", FLAG),
    ),
    **_section_fields(
        "Rtsp",
        "rtsp_",
        Url=("url", TEXT),
        UserAgent=("usragent", TEXT),
        ServerIp=("serverip", TEXT),
        ClientBeginPort=("clibgnport", INTEGER),
        ClientEndPort=("cliendport", INTEGER),
        ServerBeginPort=("servbgnport", INTEGER),
        ServerEndPort=("servendport", INTEGER),
        VideoStreamCount=("vdostrmcnt", INTEGER),
        AudeoStreamCount=("adostrmcnt", INTEGER),
        ResDelay=("resdelay", INTEGER),
    ),
    **_section_fields(
        "Ftp",
        "ftp_",
        State=("state", INTEGER),
        UserCount=("usrcount", INTEGER),
        CurrentDir=("currentdir", TEXT),
        TransMode=("transmode", INTEGER),
        TransType=("transtype", INTEGER),
        FileCount=("filecount", INTEGER),
        FileSize=("filesize", INTEGER),
        RspTm=("rsptm", INTEGER),
        TransTm=("transtm", INTEGER),
    ),
    **_section_fields(
        "Mail",
        "mail_",
        MsgType=("msgtype", INTEGER),
        RspState=("rspstate", INTEGER),
        UserName=("usrname", TEXT),
        RecverInfo=("recvinfo", TEXT),
        Len=("len", INTEGER),
        DomainInfo=("domninfo", TEXT),
        RecvAccount=("recvacont", TEXT),
        Hdr=("hdr", TEXT),
        AcsType=("acstype", INTEGER),
    ),
    **_section_fields(
        "Dns",
        "dns_",
        Domain=("domain", TEXT),
        IpCount=("ipcount", INTEGER),
        IpVersion=("ipver", INTEGER),
        Ip=("ip", TEXT),
        Ips=("ips", TEXT_LIST),
        RspCode=("rspcode", INTEGER),
        ReqCount=("rspcount", INTEGER),
        RspRecordCount=("rsprcdcnt", INTEGER),
        AuthCnttCount=("authcntcnt", INTEGER),
        ExtraRecordCount=("xtrrcdcnt", INTEGER),
        RspDelay=("rspdelay", INTEGER),
        PktValid=("pktvalid", FLAG),
    ),
    **_section_fields("Dns.IpInfo", "dns_", **GEO),
    **_section_fields("Vpn", "vpn_", Type=("type", INTEGER)),
    **_section_fields("Proxy", "proxy_", Type=("type", INTEGER)),
    **_section_fields("QQ", "qq_", Number=("num", TEXT)),
    **_section_fields(
        "App",
        "app_",
        ProtoInfo=("protoinf", INTEGER),
        Status=("status", INTEGER),
        ClassId=("classid", INTEGER),
        Proto=("proto", INTEGER),
        File=("file", TEXT),
    ),
    **_section_fields("App.FileLocation", "app_floc", **_CAPTURE_LOCATION),
    **_section_fields("Ssl", "ssl_", FailReason=("failresn", INTEGER)),
    **_section_fields("Ssl.Server", "serv_", **_VERIFICATION),
    **_section_fields("Ssl.Server.Cert", "scert_", **_CERTIFICATE),
    **_section_fields(
        "Ssl.Server.Cert.FileLocation", "sc_floc_", **_CERTIFICATE_LOCATION
    ),
    **_section_fields("Ssl.Client", "cli_", **_VERIFICATION),
    **_section_fields("Ssl.Client.Cert", "ccert_", **_CERTIFICATE),
    **_section_fields(
        "Ssl.Client.Cert.FileLocation", "cc_floc_", **_CERTIFICATE_LOCATION
    ),
}

_BY_PATH = {field.path: field for field in FLAT_FIELDS.values()}


def connection_field(path: str) -> Field:
    """Look up a connection record field by its dotted path, such as ``Http.Host``."""
    return _BY_PATH[path]


# Aliases for the connection fields that most jobs use.
COMMON_FIELDS = {
    "time": connection_field("Time"),
    "start_time": connection_field("ConnTime.Start"),
    "end_time": connection_field("ConnTime.End"),
    "sip": connection_field("Conn.Sip"),
    "dip": connection_field("Conn.Dip"),
    "sport": connection_field("Conn.Sport"),
    "dport": connection_field("Conn.Dport"),
    "proto": connection_field("Conn.Proto"),
    "flow_up": Field("ConnSt.FlowUp", COUNT),
    "flow_down": Field("ConnSt.FlowDown", COUNT),
    "packets_up": Field("ConnSt.PktUp", COUNT),
    "packets_down": Field("ConnSt.PktDown", COUNT),
    "server_flow_up": connection_field("ServSt.FlowUp"),
    "server_flow_down": connection_field("ServSt.FlowDown"),
    "server_packets_up": connection_field("ServSt.PktUp"),
    "syn_answered": connection_field("Tcp.Handshake12"),
    "answer_acknowledged": connection_field("Tcp.Handshake23"),
}


def connection_fields(*names: str, **paths: str) -> dict[str, Field]:
    """Look up common fields by alias, and any others as ``column="Section.Key"``."""
    common = {name: COMMON_FIELDS[name] for name in names}
    return common | {name: connection_field(path) for name, path in paths.items()}
