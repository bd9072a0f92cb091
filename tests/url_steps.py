"""URLs normalized character by character, to compare the library's expressions with."""

from __future__ import annotations

import re

from linkpulse.functions.urls import MAX_URL_LENGTH, host_or_reason

DEFAULT_PORTS = {"http": 80, "https": 443}
_C0 = {chr(i) for i in range(0x20)}
_FRAGMENT_SET = _C0 | {" ", '"', "<", ">", "`"}
_QUERY_SET = _C0 | {" ", '"', "#", "<", ">", "'"}
_PATH_SET = _C0 | {" ", '"', "#", "<", ">", "?", "`", "{", "}"}
_USERINFO_SET = _PATH_SET | {"/", ":", ";", "=", "@", "[", "\\", "]", "^", "|"}
_SCHEME = re.compile(r"^([A-Za-z][A-Za-z0-9+.\-]*):")
_SINGLE_DOT = {".", "%2e"}
_DOUBLE_DOT = {"..", ".%2e", "%2e.", "%2e%2e"}


def _encode(text: str, encode_set: set[str]) -> str:
    out = []
    for ch in text:
        if ch in encode_set or ord(ch) > 0x7E:
            out.append("".join(f"%{b:02X}" for b in ch.encode("utf-8", "surrogatepass")))
        else:
            out.append(ch)
    return "".join(out)


def _path(raw: str) -> str:
    segments = raw.replace("\\", "/").split("/")[1:] if raw else []
    out: list[str] = []
    for i, seg in enumerate(segments):
        last = i == len(segments) - 1
        low = seg.lower()
        if low in _DOUBLE_DOT:
            if out:
                out.pop()
            if last:
                out.append("")
        elif low in _SINGLE_DOT:
            if last:
                out.append("")
        else:
            out.append(_encode(seg, _PATH_SET))
    return "/" + "/".join(out)


def parse_http_url(text: str | None) -> tuple[str | None, str | None]:
    """(serialization, None) for an accepted http(s) URL, else (None, reason)."""
    if text is None:
        return None, None
    trimmed = text.strip("".join(chr(i) for i in range(0x21)))
    if trimmed == "":
        return None, "empty"
    if len(trimmed) > MAX_URL_LENGTH:
        return None, "too_long"
    s = re.sub(r"[\t\n\r]", "", trimmed)
    m = _SCHEME.match(s)
    if not m:
        return None, "no_scheme"
    scheme = m.group(1).lower()
    if scheme not in DEFAULT_PORTS:
        return None, "scheme_not_http"
    rest = s[m.end():].lstrip("/\\")
    end = len(rest)
    for ch in "/\\?#":
        pos = rest.find(ch)
        if pos != -1:
            end = min(end, pos)
    authority, tail = rest[:end], rest[end:]
    userinfo = ""
    if "@" in authority:
        creds, authority = authority.rsplit("@", 1)
        user, _, password = creds.partition(":")
        user, password = _encode(user, _USERINFO_SET), _encode(password, _USERINFO_SET)
        if user or password:
            userinfo = user + (":" + password if password else "") + "@"
    if authority == "":
        return None, "no_host"
    port_text = ""
    host_raw = authority
    bracket_end = authority.rfind("]")
    colon = authority.rfind(":")
    if colon > bracket_end:
        host_raw, port_raw = authority[:colon], authority[colon + 1:]
        if port_raw != "":
            if not port_raw.isascii() or not port_raw.isdigit():
                return None, "invalid_port"
            port = int(port_raw)
            if port > 65535:
                return None, "invalid_port"
            if port != DEFAULT_PORTS[scheme]:
                port_text = f":{port}"
    if host_raw == "":
        return None, "no_host"
    host, reason = host_or_reason(host_raw)
    if reason:
        return None, reason
    fragment = None
    if "#" in tail:
        tail, fragment = tail.split("#", 1)
    query = None
    if "?" in tail:
        tail, query = tail.split("?", 1)
    out = f"{scheme}://{userinfo}{host}{port_text}{_path(tail)}"
    if query is not None:
        out += "?" + _encode(query, _QUERY_SET)
    if fragment is not None:
        out += "#" + _encode(fragment, _FRAGMENT_SET)
    return out, None
