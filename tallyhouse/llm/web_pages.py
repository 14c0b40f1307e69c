"""Extract a web page's text, title and links from a raw HTTP response."""

import html
import re
import zlib
from dataclasses import dataclass, field

from tallyhouse.llm.warc import Head

# A body that decompresses to more than this is treated as a decompression bomb and reported as unreadable.
MAX_BODY_BYTES = 128 << 20
# HTML elements that start a new line of text.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
# The attribute that holds the URL for each linking element.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
    "form": "action",
}

_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,8})(?:;[^\r\n]*)? *\r?\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
# No pattern backtracks and unclosed markup matches to the end of input, so malformed pages also parse in linear time.
_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<raw>script|style|title|template)(?=[\s>])[^>]*+>?(?P<inside>.*?)(?:</(?P=raw)[^>]*+>?|\Z)
      | /?(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?][^>]*+>?
    )""",
    re.I | re.S | re.X,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


@dataclass
class Page:
    """A page's visible text (one line per block element), title, meta tags and links."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def split_response(block: bytes) -> tuple[Head | None, bytes]:
    """Split a block into its HTTP header (None if absent) and raw payload."""
    if not block.startswith(b"HTTP/"):
        return None, block
    header, *payload = _HEAD_END.split(block, maxsplit=1)
    return Head.parse(header), b"".join(payload)


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Crawlers often decode it themselves but keep the header, so non-chunked payloads are returned unchanged.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(payload, position):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(payload[size_match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else payload


def _decompress_body(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError("unknown content encoding")
    for wbits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(body, MAX_BODY_BYTES)
        except zlib.error:
            continue
        if decompressor.unconsumed_tail:
            raise ValueError("body too large")
        return decompressed
    raise ValueError("damaged content encoding")


def decode_body(payload: bytes, headers: dict[str, str]) -> str:
    """Decode the payload using the charset declared in the headers or the page, falling back to UTF-8.

    Raises ValueError if the payload cannot be decompressed.
    """
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = _decode_chunked(payload)
    body = _decompress_body(payload, headers.get("content-encoding", "").lower())
    charset_match = _CHARSET.search(headers.get("content-type", "")) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    try:
        text = body.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    return text.removeprefix("\N{BYTE ORDER MARK}")


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): html.unescape("".join(value))
        for name, *value in _ATTRIBUTE.findall(source)
    }


def parse_html(source: str) -> Page:
    """Parse HTML, tolerating malformed markup. Scripts, styles and comments are skipped, and links are not resolved."""
    page, lines = Page(), []
    leading_text, *rest = _MARKUP.split(source)
    line = [leading_text]
    for raw_tag, raw_content, tag, attributes, text in zip(
        *[iter(rest)] * (_MARKUP.groups + 1)
    ):
        element = (tag or raw_tag or "").lower()
        if element in BLOCK_ELEMENTS:
            lines.append("".join(line))
            line = []
        elif element == "title" and raw_tag and page.title is None:
            page.title = _normalize_text(raw_content)
        elif element == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif attributes and element in LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes).get(LINK_ATTRIBUTES[element]):
                page.links.append(
                    {
                        "path": f"{element.upper()}@/{LINK_ATTRIBUTES[element]}",
                        "url": url,
                    }
                )
        line.append(text)
    page.text = "\n".join(
        filter(None, map(_normalize_text, filter(None, [*lines, "".join(line)])))
    )
    return page
