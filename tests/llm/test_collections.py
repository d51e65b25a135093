"""Reports and archives over whole collections, against plain versions of themselves, over made-up rows."""

import hashlib
import io
import random
import re
import zipfile
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardlens.llm import manifest, source_divergence as divergence
from cardlens.llm.archives import data_start, members, read_archives, write_archives
from cardlens.llm.manifest import merkle_proofs
from cardlens.llm.source_divergence import source_divergence


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --- differences between sources ----------------------------------------------

@pytest.fixture(scope="module")
def sources():
    rng = random.Random(5)
    words = ["a", "Ab", "exactly8", "ninechars", "Sixteen_Letters_", "sixteenletterxyz", "seventeenletterxy", "é" * 5, "漢字" * 20, "x" * 70, "X" * 71]
    rows = []
    for i in range(300):
        lang, source = rng.choice([("en", "s1"), ("en", "s2"), ("en", "s3"), ("de", "s1"), ("de", None), (None, "s9")])
        text = "".join(rng.choice(words[: 4 + i % 8]) + rng.choice([" ", "1", "\n", "…" if i % 9 == 0 else "-"]) for _ in range(rng.randint(0, 30)))
        rows.append((i, text if i % 17 else None, lang, source))
    return rows + [(300, "only here", "en", "empty"), (301, "", "xx", "s1"), (302, "", "xx", "s2"), (1, "a a a", "en", "s1")]


def plain_divergence(rows, least_docs, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        every = sum((counts[g] for g in groups if g[0] == lang), Counter())

        def share(c):
            n = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (n + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = share(counts[lang, source]), share(every)
        pairs = []
        for other in {g[1] for g in groups if g[0] == lang} - {source}:
            r = share(counts[lang, other])
            pairs.append((sum(apart(p[t], r[t]) for t in kept), other))
        terms = [(apart(p[t], q[t]), t) for t in kept if counts[lang, source][t] and p[t] > q[t]]
        for part, found in (("pair", pairs), ("term", terms)):
            ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))
            out |= {(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked[: top if part == "term" else None], 1)}
    return out


@pytest.mark.parametrize("chunk", [divergence.CHUNK, 90])
def test_sources_differ_as_counted_by_hand(spark, sources, chunk, monkeypatch):
    monkeypatch.setattr(divergence, "CHUNK", chunk)  # 90 bytes: texts are cut into pieces
    docs = spark.createDataFrame([(*r, 1) for r in sources], "doc_id long, text string, lang string, source string, place int").repartition(3)
    found = [tuple(r) for r in source_divergence(docs, 10, 3).select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(sources, 10, 3)


def test_no_documents_no_differences(spark):
    assert source_divergence(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0


# --- archives -------------------------------------------------------------------

def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>é</p>" * 200
    pages = [(i, f"http://example.com/{i}?q=a b", long) for i in range(40)] + [
        (50, None, None), (51, "x\r\ny: z", ""), (52, "u", "short"), (53, "u", "short"), (54, "ü", "<b>\r\n\r\n</b>" * 100_000), (None, "n", "z" * 2000),
    ]
    rows = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    written = write_archives(rows, str(tmp_path / "a"), package_bytes=2000)
    assert written.count() > 3 and written.agg(F.sum("n_records")).first()[0] == len(pages)
    found = {r.record_id: r for r in read_archives(written).collect()}
    assert len(found) == len(pages)
    for page_id, _, html in pages:
        payload, r = (html or "").encode(), found[f"urn:page:{'' if page_id is None else page_id}"]
        copy = page_id is not None and page_id < 39
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "urn:page:39") if copy else ("response", None))
        assert r.payload == (None if copy else payload)
    assert read_archives(write_archives(rows.limit(0), str(tmp_path / "b"))).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_package_directory(wide, monkeypatch):
    if wide:  # makes the writer use ZIP64 fields for small files too
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out, contents = io.BytesIO(), {"archive/é.warc.gz": b"PK\5\6" * 9, "indexes/a.cdx": b"b" * 99, "empty": b""}
    with zipfile.ZipFile(out, "w") as z:
        for name, data in contents.items():
            z.writestr(name, data, zipfile.ZIP_DEFLATED if name.startswith("indexes") else zipfile.ZIP_STORED)
        z.comment = b"made up for this test"
    data = out.getvalue()
    read_at = lambda at, n: data[at : at + n]
    listed = members(read_at, len(data))
    got = {m.name: read_at(data_start(read_at, m), m.n_bytes) for m in listed}
    assert {m.name: got[m.name] if m.stored else zlib.decompress(got[m.name], -15) for m in listed} == contents
    with pytest.raises(ValueError, match="no end record"):
        members(lambda at, n: b"x" * n, 100)


# --- proofs ----------------------------------------------------------------------

def plain_proofs(rows):
    """doc_id -> leaf, subroot, root and siblings, by building every level."""

    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    def tree(hashes):
        beside, groups = [[] for _ in hashes], [[i] for i in range(len(hashes))]
        while len(hashes) > 1:
            runs = [range(i, min(i + 8, len(hashes))) for i in range(0, len(hashes), 8)]
            for run in runs:
                for at in run:
                    for leaf in groups[at]:
                        beside[leaf] += [hashes[j] for j in run if j != at]
            groups = [[x for at in run for x in groups[at]] for run in runs]
            hashes = [sha("".join(hashes[at] for at in run)) for run in runs]
        return (hashes or [None])[0], beside

    langs = defaultdict(list)
    for doc_id, source, lang, n_chars, text in rows:
        langs[lang].append((doc_id, sha("".join(map(field, (doc_id, source, lang, n_chars, text))))))
    order = sorted(langs, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: tree([h for _, h in sorted(langs[lang])]) for lang in order}
    root, above = tree([trees[lang][0] for lang in order])
    return {
        doc_id: (h, trees[lang][0], root, "".join(trees[lang][1][i] + above[order.index(lang)]))
        for lang in order
        for i, (doc_id, h) in enumerate(sorted(langs[lang]))
    }


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_lead_to_the_root(spark, levels, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8**levels)
    sizes = {"en": 700, None: 9, "": 1, "de": 8, "zz": 65, **{f"l{i}": 2 for i in range(6)}}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    random.Random(2).shuffle(langs)
    rows = [(i, "s" if i % 7 else None, lang, i % 5 or None, ["Text É", None, "", "low"][i % 4]) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, size int").repartition(3)
    found = merkle_proofs(docs, F.when(F.col("doc_id") % 3 == 0, F.lower("text"))).collect()
    want = plain_proofs(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, "".join(b.before + b.after for b in r.beside)) == want[r.doc_id]
        assert (r.folded_root == r.root) == (not (r.doc_id % 3 == 0 and r.doc_id % 4 == 0))


def test_proofs_of_odd_tables(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    assert merkle_proofs(spark.createDataFrame([], schema)).count() == 0
    twice = merkle_proofs(spark.createDataFrame([(1, "s", "en", 1, "a")] * 2 + [(None, None, None, None, None)], schema)).collect()
    assert len(twice) == 3 and len({r.leaf for r in twice}) == 2 and all(r.folded_root == r.root for r in twice)
