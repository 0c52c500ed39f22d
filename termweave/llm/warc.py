"""Web archives (WARC 1.1): writing pages as records and reading archives in parallel.

A record starts with ``WARC/1.1``, but the same characters may stand inside a
page, so a task that starts reading in the middle of a file can't tell a record from
a quotation. Reading therefore has two steps:

1. Tasks cut their part of a file at every such mark and note, for each candidate,
   where it starts and where the next record would start by its declared length.
2. A record is real if it can be reached from the start of the file by these links.
   Candidates of one task that follow each other are first joined into runs; pointer
   jumping over the runs, whose number grows with tasks and quotations and not with
   records, then finds the reachable ones in a logarithmic number of rounds.

Pages that quote a mark are put together again from their pieces. Everything is done by
built-in expressions, and page texts are not shuffled except for such pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.sources.storage import reliable_checkpoint, write_new

MARK = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
#: First copies of repeated payloads that are broadcast at most; more are joined by a shuffle.
BROADCAST_COPIES = 1_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in base 32, upper case: each five hex digits give four of 32."""
    digest = F.sha1(data)
    groups = (F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8))
    return F.translate(F.concat(*groups), HEX_DIGITS, BASE32_DIGITS)


def _line(name: str, value: Column) -> Column:
    """A header line; nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    date: str = "2026-01-01T00:00:00Z", least_bytes: int = 0,
) -> str:
    """Writes one record for each page as WARC files in the new folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest id
    is stored as a response and the others as revisits that refer to it. A null page is an
    empty payload, a null url is left out, line breaks in a url become spaces. Repeated
    rows are written as often as they occur; no pages give no records.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.translate(F.col(url_col), "\r\n", "  ").alias("url"), payload.alias("payload"),
        F.octet_length(payload).alias("size"), sha1_base32(payload.cast("binary")).alias("digest"),
    )
    repeated = (
        rows.filter(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1").select("digest", "first")
    )
    repeated = reliable_checkpoint(repeated)
    few = repeated.count() <= BROADCAST_COPIES
    rows = rows.join(F.broadcast(repeated) if few else repeated, "digest", "left")
    revisit = F.coalesce((F.col("first") != F.col("id")) & (F.col("size") >= least_bytes), F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        F.lit("Content-Length: "), F.col("size").cast("string"), F.lit(GAP),
    )
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    header = F.concat(
        F.lit(MARK),
        F.when(revisit, "WARC-Type: revisit\r\n").otherwise("WARC-Type: response\r\n"),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(">"))),
        _line("WARC-Target-URI", F.col("url")),
        F.lit(f"WARC-Date: {date}\r\n"),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, _line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))).otherwise(""),
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}\r\n")).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        F.lit("Content-Length: "), length.cast("string"), F.lit(GAP),
    )
    record = F.concat(header, http, F.when(revisit, "").otherwise(F.col("payload")))
    return write_new(rows.select(record.alias("value")), path, "text", options={"lineSep": GAP})


def _header(text: Column, name: str, pattern: str = "[^\\r\\n]*") -> Column:
    found = F.regexp_extract(text, f"(?im)^{name}: *({pattern})", 1)
    return F.when(found != "", found)


def _fields(text: Column) -> dict[str, Column]:
    """What a record holds, given everything after its mark."""
    header = F.substring_index(text, GAP, 1)
    http = F.substring_index(F.substring_index(text, GAP, 2), GAP, -1)
    before = F.octet_length(header) + F.octet_length(http) + 2 * len(GAP)
    block = _header(header, "Content-Length", "[0-9]{1,18}").cast("bigint")
    payload = F.substring(text.cast("binary"), before + 1, (block - F.octet_length(http) - len(GAP)).cast("int"))
    revisit = F.lower(_header(header, "WARC-Type")) == "revisit"
    return {
        "record_type": F.lower(_header(header, "WARC-Type")),
        "record_id": _header(header, "WARC-Record-ID"),
        "target_uri": _header(header, "WARC-Target-URI"),
        "refers_to": _header(header, "WARC-Refers-To"),
        "payload_bytes": F.when(revisit, _header(http, "Content-Length", "[0-9]{1,18}").cast("bigint")).otherwise(F.octet_length(payload)),
        "payload_digest": F.when(revisit, F.regexp_replace(_header(header, "WARC-Payload-Digest"), "^sha1:", "")).otherwise(sha1_base32(payload)),
    }


def _candidates(chunks: DataFrame) -> DataFrame:
    """Adds to each piece where it starts in its file, in bytes, and where the next record would start."""
    header = F.substring_index("text", GAP, 1)
    block = _header(header, "Content-Length", "[0-9]{1,18}").cast("bigint")
    needed = F.when(F.contains(F.col("text"), F.lit(GAP)), F.octet_length(header) + block + 2 * len(GAP) + len(MARK))
    sized = chunks.select("file", "part", "id", (F.octet_length("text") + len(MARK)).alias("size"), needed.alias("needed"), *(
        v.alias(k) for k, v in _fields(F.col("text")).items()
    ))
    sized = reliable_checkpoint(sized)
    parts = sized.groupBy("file", "part").agg(F.sum("size").alias("total"))
    before = Window.partitionBy("file").orderBy("part")
    parts = parts.select("file", "part", (F.sum("total").over(before) - F.col("total")).alias("offset"))
    inside = Window.partitionBy("file", "part").orderBy("id")
    start = F.col("offset") + F.sum("size").over(inside) - F.col("size")
    placed = sized.join(parts, ["file", "part"]).withColumn("start", start)
    return placed.withColumn("next", F.col("start") + F.col("needed")).drop("offset", "needed")


def _reachable(candidates: DataFrame) -> DataFrame:
    """The candidates that a chain of records from the start of their file leads to."""
    inside = Window.partitionBy("file", "part").orderBy("start")
    breaks = F.coalesce(F.lag("next").over(inside) != F.col("start"), F.lit(True))
    runs = candidates.withColumn("breaks", breaks).withColumn("run", F.sum(F.col("breaks").cast("int")).over(inside))
    runs = reliable_checkpoint(runs.drop("breaks"))
    ends = runs.groupBy("file", "part", "run").agg(F.max_by("next", "start").alias("next"))
    entries = runs.select("file", F.struct("part", "run").alias("to"), F.col("start").alias("entry"))
    links = ends.select("file", F.struct("part", "run").alias("at"), F.col("next").alias("entry")).join(entries, ["file", "entry"])
    links = reliable_checkpoint(links.select("file", "at", "to", "entry"))
    # The text before a file's first mark is a piece of its own, so the first record starts right after one mark.
    reached, known = reliable_checkpoint(entries.filter(F.col("entry") == len(MARK))), 0
    while (count := reached.count()) > known:
        known = count
        further = reached.select("file", F.col("to").alias("at")).join(links, ["file", "at"]).select("file", "to", "entry")
        reached = reliable_checkpoint(reached.select("file", "to", "entry").unionByName(further).distinct())
        ahead = links.select("file", F.col("at").alias("to"), F.col("to").alias("goal"), F.col("entry").alias("goal_entry"))
        links = reliable_checkpoint(
            links.drop("entry").join(ahead, ["file", "to"]).select("file", "at", F.col("goal").alias("to"), F.col("goal_entry").alias("entry"))
        )
    reached = reached.select("file", "to.part", "to.run", "entry")
    return runs.join(reached, ["file", "part", "run"]).filter("start >= entry").drop("entry", "run")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed WARC files in a folder.

    Returns ``record_type, record_id, target_uri, refers_to, payload_bytes,
    payload_digest``. The digest of a stored payload is computed from what was read; a
    revisit has the size and digest that its headers give. Marks and whole records inside
    payloads are text like any other. Empty files and an empty folder give no rows.
    """
    chunks = spark.read.schema("value string").text(path, lineSep=MARK).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("text"),
    )
    candidates = _candidates(chunks)
    candidates = reliable_checkpoint(candidates)
    records = reliable_checkpoint(_reachable(candidates))
    columns = ["record_type", "record_id", "target_uri", "refers_to", "payload_bytes", "payload_digest"]
    whole = records.filter(F.col("next") <= F.col("start") + F.col("size")).select(*columns)
    cut = records.filter(F.col("next") > F.col("start") + F.col("size")).select("file", F.col("start").alias("owner"))
    if cut.isEmpty():
        return whole
    # Each piece belongs to the last record that starts at or before it.
    places = candidates.select("file", "start", "id").join(
        records.select("file", "start", F.col("start").alias("record")), ["file", "start"], "left"
    )
    so_far = Window.partitionBy("file").orderBy("start")
    owned = places.withColumn("owner", F.last("record", ignorenulls=True).over(so_far)).join(cut, ["file", "owner"])
    pieces = chunks.select("id", "text").join(owned.select("id", "file", "owner", "start"), "id")
    joined = pieces.groupBy("file", "owner").agg(F.array_sort(F.collect_list(F.struct("start", "text"))).alias("pieces"))
    text = joined.select(F.array_join("pieces.text", MARK).alias("text"))
    return whole.unionByName(text.select(*(v.alias(k) for k, v in _fields(F.col("text")).items())))
