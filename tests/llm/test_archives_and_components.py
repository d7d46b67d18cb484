"""Archives are read back as written; components equal a plain search."""

import base64
import hashlib
import io
import random

import pytest
import zstandard

from ledgerstar.llm import warc_archive
from ledgerstar.operators.components import components
from ledgerstar.session import work_dir


def page(n):
    draw = random.Random(n)
    return f"<html><head><title>{n}</title></head><body>" + "".join(f"<p>word{draw.randrange(999)}</p>" for _ in range(80)) + "</body></html>"


@pytest.mark.parametrize("least", [0, 50])
def test_pages_round_trip(spark, least):
    made = [(i, f"http://example.org/{i}\r\nx: y", page(i % 60)) for i in range(200)]
    made += [(300, None, None), (301, "u", ""), (302, "u", "é\r\n\r\n" * 9), (None, "u", page(3)), (303, "u", "long " * 600_000), made[5]]
    folder = work_dir(spark, "test_archives")
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    archives = warc_archive.write_archives(pages, folder, least_bytes=least)
    found = warc_archive.read_archives(spark, archives, folder).collect()
    assert sorted((str(r["page_id"]), r["payload_digest"]) for r in found) == sorted(
        (str(i), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()) for i, _, h in made
    )
    html = {i: (h or "").encode() for i, _, h in made}
    for row in found:
        own = html[row["page_id"]]
        equal = [i for i, h in html.items() if i is not None and h == own] if len(own) >= least else []
        first = min(equal, default=row["page_id"])
        revisit = first != row["page_id"]
        assert (row["record_type"], row["refers_to"]) == (("revisit", first) if revisit else ("response", None))
        assert row["payload_bytes"] == len(own) and row["payload"] == (None if revisit else own)
    nothing = warc_archive.write_archives(pages.limit(0), folder)
    assert warc_archive.read_archives(spark, nothing, folder).count() == 0


def test_damaged_records_are_refused():
    record = warc_archive.record(1, "u", b"body", None, False)
    assert warc_archive.parse_record(record)["payload"] == b"body"
    # made up: records with a wrong length, digest and ending
    for damaged in (record[:-1], record.replace(b"body", b"bodx"), record.replace(b"WARC/1.1", b"HTTP/1.1"), b""):
        with pytest.raises(ValueError):
            warc_archive.parse_record(damaged)
    frame = zstandard.compress(record)
    assert len(list(warc_archive.read_archive(io.BytesIO(frame * 3)))) == 3
    with pytest.raises(ValueError):
        list(warc_archive.read_archive(io.BytesIO(frame + frame[:-5])))


def test_components(spark):
    draw = random.Random(4)
    links = [(draw.randrange(900), draw.randrange(900)) for _ in range(380)] + [(i, i + 1) for i in range(2000, 2060)]
    links += [(5000, i) for i in range(4000, 4100)]
    label = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert len(found) == len(nodes) and {r[0]: r[1] for r in found} == {n: label[n] for n in nodes}
