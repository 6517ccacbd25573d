"""Parse ARC web archives, versions 1 and 2. Each record is a header line followed by its content."""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from gzip import BadGzipFile
from typing import BinaryIO

from martkit.llm.archive_files import read_up_to

MAX_HEADER_BYTES = 2**20
VERSION_BLOCK_PREFIX = "filedesc:"

# Legacy crawlers allowed spaces in URLs and content types, so the pattern anchors on the date.
_HEADER_PREFIX = (
    r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<content_type>.{0,255}?)"
)
_HEADER_V2_FIELDS = r" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+"
_HEADER_SUFFIX = r" (?P<length>\d{1,18})\r?\n"
HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + _HEADER_SUFFIX, re.ASCII),
    2: re.compile(_HEADER_PREFIX + _HEADER_V2_FIELDS + _HEADER_SUFFIX, re.ASCII),
}
END_OF_HTTP_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")


@dataclass(frozen=True)
class ArcRecord:
    """A record or an unparseable byte range, with its offset in the uncompressed file."""

    offset: int
    fields: dict[str, str] | None = None
    content: bytes = b""
    problem: str | None = None

    @property
    def describes_file(self) -> bool:
        return self.fields["url"].startswith(VERSION_BLOCK_PREFIX)

    @property
    def date(self) -> str:
        """The capture time in ISO 8601, or the Unix epoch if the header date is invalid."""
        digits = self.fields["date"].ljust(14, "0")
        try:
            return (
                datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}").isoformat() + "Z"
            )
        except ValueError:
            return "1970-01-01T00:00:00Z"

    def split(self) -> tuple[bytes, bytes]:
        """Split the content into HTTP headers (empty if absent) and payload."""
        is_http = self.content.startswith(b"HTTP/")
        headers_end = END_OF_HTTP_HEADERS.search(self.content).end() if is_http else 0
        return self.content[:headers_end], self.content[headers_end:]


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records using the format of the most recent version block, defaulting to version 1.

    After a malformed header, parsing resumes at the next valid one. Skipped ranges, truncated
    records and decompression errors are each yielded with `problem` set.
    """
    version, offset, resyncing = 1, 0, False
    try:
        while line := stream.readline(MAX_HEADER_BYTES):
            start, offset = offset, offset + len(line)
            if line.isspace():
                continue
            text = line.decode(errors="backslashreplace")
            candidate_versions = (
                (2, 1) if text.startswith(VERSION_BLOCK_PREFIX) else (version,)
            )
            for candidate in candidate_versions:
                if header := HEADER_PATTERNS[candidate].fullmatch(text):
                    break
            if header:
                content = read_up_to(stream, int(header["length"]))
                version, offset = candidate, offset + len(content)
                problem = "truncated" if len(content) < int(header["length"]) else None
                yield ArcRecord(start, header.groupdict(), content, problem)
            elif not resyncing:
                yield ArcRecord(start, problem="unreadable header")
            resyncing = not header
    except (BadGzipFile, EOFError, zlib.error):
        yield ArcRecord(offset, problem="damaged compression")
