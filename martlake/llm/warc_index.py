"""Web archives that are written with an index and read through it.

Records are gzip members of WARC 1.1 files. The index holds each record's
file, offset, length, URL and digest. A reader picks records from the index
alone and then fetches them in sorted order, neighbours in one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake import session
from martlake.llm import files, spread

FILE_BYTES = 1 << 30
GAP, READ = 64 << 10, 8 << 20
PAGE = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "path string, offset long, length long, url string, digest string, page_id long, record_type string"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record. A revisit keeps the HTTP header, and so the payload's length, but not the payload."""
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{PAGE}{page_id}>"),
            ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if url is not None:
        head.append(("WARC-Target-URI", quote(url, safe="%/:?#[]@!$&'()*+,;=~")))
    if refers_to is None:
        body += payload
    else:
        head += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<{PAGE}{refers_to}>")]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(body)))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A record's own header, its HTTP header and its payload."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def write(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
          id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record per page to archives under ``folder`` and return the stored index.

    Of pages with the same payload of at least ``least_bytes``, the one with
    the largest id is a response and the others revisit it. Null html is
    empty, a null url is left out, a null id counts as the smallest. Rows equal
    in id and html are alike: all responses, or all revisits.
    """
    html = F.coalesce(html_col, F.lit("")).cast("binary")
    rows = pages.select(spread.whole_key(id_col).alias("id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.sha1(html).alias("sha1"))
    digests = rows.where(F.octet_length("html") >= least_bytes).select("id", "sha1").distinct()
    last = digests.groupBy("sha1").agg(F.max("id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    revisits = digests.join(last.drop("pages"), "sha1").where("id < refers_to")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, offset, path = None, 0, ""
        for batch in filter(len, batches):
            found = []
            for page, url, payload, sha1, to in batch.itertuples(index=False, name=None):
                if out is None or offset > FILE_BYTES:
                    if out is not None:
                        out.close()
                    system, place = files.fresh(f"{folder}/archives", "warc.gz")
                    out, offset, path = system.open_output_stream(place, compression=None), 0, f"{folder}/archives/{place.rsplit('/', 1)[1]}"
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                data = record(page, url, payload, digest, None if pd.isna(to) else int(to), date)
                out.write(data)
                found.append((path, offset, len(data), url, digest, page, "response" if pd.isna(to) else "revisit"))
                offset += len(data)
            yield pd.DataFrame(found, columns=[field.split()[0] for field in INDEX.split(", ")])
        if out is not None:
            out.close()

    spread.small_batches(pages.sparkSession)
    joined = rows.join(revisits, ["id", "sha1"], "left").select("id", "url", "html", "sha1", F.col("refers_to").cast("string"))
    joined.mapInPandas(run, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read(chosen: DataFrame) -> DataFrame:
    """Fetch the records that ``chosen`` rows of an index point to.

    Gives (page_id, url, payload, payload_bytes, payload_digest, record_type,
    refers_to). Digests of responses are taken anew from what was read.
    Ranges are sorted by file and offset; those less than 64 KB apart are
    fetched together, up to 8 MB at once.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file = None, None
        for batch in batches:
            spans = list(zip(batch["path"], batch["offset"].tolist(), batch["length"].tolist(), strict=True))
            i = 0
            while i < len(spans):
                if spans[i][0] != path:
                    path = spans[i][0]
                    system, place = files.locate(path)
                    file = system.open_input_file(place)
                start, end, j = spans[i][1], spans[i][1] + spans[i][2], i + 1
                while j < len(spans) and spans[j][0] == path and spans[j][1] - end <= GAP and spans[j][1] + spans[j][2] - start <= READ:
                    end = max(end, spans[j][1] + spans[j][2])
                    j += 1
                data = file.read_at(end - start, start)
                yield pd.DataFrame([_page(data[at - start:at - start + size]) for _, at, size in spans[i:j]],
                                   columns=["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                i = j

    ranges = (chosen.select("path", "offset", "length", F.floor(F.col("offset") / (8 * READ)).alias("part"))
              .repartition("path", "part").sortWithinPartitions("path", "offset").drop("part"))
    return ranges.mapInPandas(run, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to string")


def _page(data: bytes) -> tuple:
    fields, http, payload = parse(data)
    digest, to = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields.get("WARC-Refers-To")
    if to is None:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (int(fields["WARC-Record-ID"][1 + len(PAGE):-1]), fields.get("WARC-Target-URI"), None if to else payload,
            int(http["Content-Length"]), digest, fields["WARC-Type"], to and to[1 + len(PAGE):-1])


def round_trip(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive the pages in a fresh shared folder and describe every record as read back."""
    index = write(pages, session.run_folder(pages.sparkSession, "archives"), least_bytes)
    return read(index).select(spread.known("page_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                              F.col("refers_to").cast("long").alias("refers_to"))
