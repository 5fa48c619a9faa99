"""Check that every field of a connection record maps to its own column."""

import json
import re

from wireloom.domain.flat_records import flatten
from wireloom.sources.tables import literal_dataframe

# Each entry lists sections with optional column prefixes, followed by key=column_suffix pairs.
# A dot is the top level. Type markers: # integer, ? boolean, [] list; unmarked fields are strings.
LAYOUT = """
.: Id=xdr_id# Ipv4=ipv4? Class=class# Type=type# Time=time# Vendor=vendor Xdr_Details=xdr_details
  Offline_Tag=offline_tag Task_Id=task_id
Conn: Sport=conn_sport# Dport=conn_dport# Proto=conn_proto# Sip=conn_sip Dip=conn_dip
ConnSt: FlowUp=cst_flup# FlowDown=cst_fld# PktUp=cst_pktup# PktDown=cst_pktd# IpFragUp=cst_ipfragup#
  IpFragDown=cst_ipfragd#
ConnTime: Start=ctime_start# End=ctime_end#
ConnEx: Over=cex_over? Dir=cex_dir?
Vpn: Type=vpn_type#
Proxy: Type=proxy_type#
QQ: Number=qq_num
Ssl: FailReason=ssl_failresn#
ServSt: FlowUp=sst_flup# FlowDown=sst_fld# PktUp=sst_pktup# PktDown=sst_pktd# IpFragUp=sst_ipfragup#
  IpFragDown=sst_ipfragd# TcpDisorderUp=sst_tcpdsodup# TcpDisorderDown=sst_tcpdsodd#
  TcpRetranUp=sst_tcpretrup# TcpRetranDown=sst_tcpretrd#
Tcp: DisorderUp=tcp_dsodup# DisorderDown=tcp_dsodd# RetranUp=tcp_retranup# RetranDown=tcp_retrand#
  SynAckDelay=tcp_synackdly# AckDelay=tcp_ackdelay# ReportFlag=tcp_rportflag#
  CloseReason=tcp_clsresn# FirstRequestDelay=tcp_fstreqdly# FirstResponseDelay=tcp_fstrepdly#
  Window=tcp_window# Mss=tcp_mss# SynCount=tcp_syncount# SynAckCount=tcp_synackcont#
  AckCount=tcp_ackcount# SessionOK=tcp_sesionok? Handshake12=tcp_hndshk12? Handshake23=tcp_hndshk23?
  Open=tcp_open# Close=tcp_close#
Http: Host=http_host Url=http_url XonlineHost=http_xolhost UserAgent=http_usragnt
  ContentType=http_cnttype Refer=http_refer Cookie=http_cookie Location=http_loction
  Request=http_request Response=http_response RequestTime=http_reqtime#
  FirstResponseTime=http_fstrsptm# LastContentTime=http_lstcnttm# ServTime=http_servtime#
  ContentLen=http_cntntlen# StateCode=http_statcode# Method=http_method# Version=http_version#
  HeadFlag=http_headflag? ServFlag=http_servflag# RequestFlag=http_reqflag? Browser=http_browser#
  Portal=http_portal#
Http.RequestLocation=http_reql Http.ResponseLocation=http_rspl App.FileLocation=app_floc: File=file
  Offset=ofst# Size=size# Signature=sgnt
Conn.SipInfo=conn_s Conn.DipInfo=conn_d Http.HostIpInfo=http_ Dns.IpInfo=dns_: Country=country
  Province=province Organization=org Network=network Lng=lng Lat=lat TimeZone=timezone UTC=utc
  RegionalismCode=regioncode PhoneCode=phonecode CountryCode=countrycode ContinentCode=continentcode
Sip: CallingNo=sip_callingno CalledNo=sip_calledno SessionId=sip_sessionid CallDir=sip_calldir#
  CallType=sip_calltype# HangupReason=sip_hngupresn# SignalType=sip_signaltype#
  StreamCount=sip_strmcount# Malloc=sip_malloc? Bye=sip_bye? Invite=sip_invite?
Rtsp: Url=rtsp_url UserAgent=rtsp_usragent ServerIp=rtsp_serverip ClientBeginPort=rtsp_clibgnport#
  ClientEndPort=rtsp_cliendport# ServerBeginPort=rtsp_servbgnport# ServerEndPort=rtsp_servendport#
  VideoStreamCount=rtsp_vdostrmcnt# AudeoStreamCount=rtsp_adostrmcnt# ResDelay=rtsp_resdelay#
Ftp: State=ftp_state# UserCount=ftp_usrcount# CurrentDir=ftp_currentdir TransMode=ftp_transmode#
  TransType=ftp_transtype# FileCount=ftp_filecount# FileSize=ftp_filesize# RspTm=ftp_rsptm#
  TransTm=ftp_transtm#
Mail: MsgType=mail_msgtype# RspState=mail_rspstate# UserName=mail_usrname RecverInfo=mail_recvinfo
  Len=mail_len# DomainInfo=mail_domninfo RecvAccount=mail_recvacont Hdr=mail_hdr
  AcsType=mail_acstype#
Dns: Domain=dns_domain IpCount=dns_ipcount# IpVersion=dns_ipver# Ip=dns_ip Ips=dns_ips[]
  RspCode=dns_rspcode# ReqCount=dns_rspcount# RspRecordCount=dns_rsprcdcnt#
  AuthCnttCount=dns_authcntcnt# ExtraRecordCount=dns_xtrrcdcnt# RspDelay=dns_rspdelay#
  PktValid=dns_pktvalid?
App: ProtoInfo=app_protoinf# Status=app_status# ClassId=app_classid# Proto=app_proto# File=app_file
Ssl.Server=serv_ Ssl.Client=cli_: Verfy=vfy? VerfyFailedDesc=vfyflddsc VerfyFailedIdx=vfyfldidx#
Ssl.Server.Cert=scert_ Ssl.Client.Cert=ccert_: Version=ver# SerialNumber=srlnum NotBefore=nbef#
  NotAfter=naft# KeyUsage=kusg# CountryName=cntrnam OrganizationName=ognznam
  OrganizationUnitName=ognzunam CommonName=comnnam
Ssl.Server.Cert.FileLocation=sc_floc_ Ssl.Client.Cert.FileLocation=cc_floc_: DbName=dbnam
  TableName=tbnam Signature=sgnt
"""


def parse_expected_fields():
    for sections, keys in re.findall(r"(.+): (.+)", LAYOUT.replace("\n  ", " ")):
        for section in sections.split():
            path, _, prefix = section.partition("=")
            for key, suffix, type_marker in re.findall(r"(\w+)=(\w+)(\S*)", keys):
                yield [
                    *filter(None, path.split(".")),
                    key,
                ], prefix + suffix, type_marker


def invented_record(bit):
    """Build a synthetic JSON record and its expected flattened row.

    Each boolean holds one bit of its field index, so it has a unique pattern across records.
    """
    record, row = {}, {}
    for index, ((*sections, key), column, type_marker) in enumerate(
        parse_expected_fields()
    ):
        values = {
            "": f"text {index}",
            "#": 100 + index,
            "?": index >> bit & 1,
            "[]": ["a", "b"],
        }
        node = record
        for section in sections:
            node = node.setdefault(section, {})
        node[key] = row[column] = values[type_marker]
    return json.dumps(record), row | {"conn_proto": "udp", "dns_ips": "a__b"}


def test_flatten_maps_each_field_to_its_own_column(spark):
    lines, expected = zip(*map(invented_record, range(8)), strict=True)
    flat_df = flatten(literal_dataframe(spark, zip(lines), "line string"))
    assert len(expected[0]) == 227
    assert tuple(row.asDict() for row in flat_df.collect()) == expected
