"""Set phrases, middles to fill and token files, against plain Python versions of what they promise."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import tidings.llm.collocations as collocations
from tidings.llm.collocations import find_collocations
from tidings.llm.common import open_folder
from tidings.llm.fill_in_middle import build_lanes, fill_in_middle, find_ranks, restore
from tidings.llm.token_files import default_tokenizer, read_manifest, read_tokens, write_tokens

# Invented texts: white space of all kinds, markers, accents, marks side by side.
ODD_TEXTS = [
    None, "", " ", "\n", "one", "  lead", "trail  \n", "a  b", "a \n b", "x　  y \n\nz", "don't, it's. 'll!x 1,2.3 a...b é, é. é!?",
    "<|endoftext|> a<|endoftext|>b", "a\x1c b\x85 c \x0bd", "🎉🎉 , x.y", "held <P> marker", "cut <S", "> cut <", "word " * 3000, "w" * 5000,
]


def plain_collocations(rows, least, top):
    found, totals, lower = defaultdict(Counter), Counter(), str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * candidates[q]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("held", [1 << 20, 200])
def test_collocations_equal_a_full_count(spark, monkeypatch, held):
    monkeypatch.setattr(collocations, "HELD", held)
    monkeypatch.setattr(collocations, "BURST", 8)
    monkeypatch.setattr(collocations, "RUN_WORDS", held // 4)
    draw = random.Random(5)
    words = ["New", "york", "city", "é", "of", "the", "the", "of", "a b", "x-y", "10"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", ". ", ",", "\n"]) for _ in range(60)) for _ in range(80)]
    rows = [(draw.choice(["en", "fr", None]), text, "mine") for text in texts] + [("en", None, "x"), (None, "", "x"), ("de", "once", "x")]
    rows += [("en", "set phrase here", "copies")] * 30
    docs = spark.createDataFrame(rows, "lang string, text string, n string").repartition(3)
    found = find_collocations(docs, least=4, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain_collocations([row[:2] for row in rows], 4, 40)


def test_large_counts_score_exactly(spark):
    one = spark.createDataFrame([("en", "a b", 1)], "lang string, text string, x int")
    assert find_collocations(one.limit(0)).collect() == []
    assert [tuple(x)[3:] for x in find_collocations(one, least=1).collect()] == [(1, 1, 1, 2, 1000000)]


def test_skip_lists_reach_every_rank():
    draw = np.random.default_rng(3)
    counts = np.array([0, 1, 700, 0, 33])
    points = draw.integers(1, 9, counts.sum())
    lanes, heads = build_lanes(points, counts)
    assert len(lanes) > 3
    first = np.cumsum(counts) - counts
    for text, count in enumerate(counts):
        ranks = np.arange(count + 1)
        expected = np.concatenate([[0], np.cumsum(points[first[text] : first[text] + count])])
        assert (find_ranks(lanes, np.repeat(heads[text], count + 1), ranks) == expected).all()


def plain_middle(key, text):
    text, unit = text or "", re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
    units, digest = unit.findall(text), hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return text, "plain", len(units), None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    before, middle, after = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return f"<S>{after}<P>{before}<M>{middle}", "spm", len(units), len(before), len(middle)
    return f"<P>{before}<S>{after}<M>{middle}", "psm", len(units), len(before), len(middle)


def test_middles_equal_plain_cuts_and_restore(spark):
    rows = [(key, text, "kept") for text in ODD_TEXTS for key in (None, *range(12))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = fill_in_middle(docs).withColumn("back", restore(F.col("made.text"), F.col("made.form"))).collect()
    assert len(made) == len(rows) and {row.form for row in made} == {"kept"}
    for row in made:
        assert tuple(row.made) == plain_middle(row.doc_id, row.text)
        assert row.back == (row.text or "")
    assert {row.made.form for row in made} == {"plain", "spm", "psm"}
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_token_files_hold_the_library_ids_in_order(spark, tmp_path):
    rows = [(7 * i % 41 - 5, text, "x") for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", "x"), (3, "twice", "x"), (3, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(4)
    manifest = write_tokens(docs, str(tmp_path / "tokens"), default_tokenizer())
    found = sorted(read_tokens(spark, str(tmp_path / "tokens")).collect(), key=lambda row: row.start)
    library = Tokenizer.from_file(default_tokenizer())
    ids = {text: library.encode(text or "", add_special_tokens=False).ids + [0] for _, text, _ in rows}
    assert [row.doc_id for row in found] == sorted((row[0] for row in rows), key=lambda x: (x is not None, x or 0))
    assert sorted((str(row.doc_id), row.token_ids) for row in found) == sorted((str(key), ids[text]) for key, text, _ in rows)
    place = 0
    for row in found:
        assert (row.start, row.n_tokens) == (place, len(row.token_ids))
        assert row.ids_crc32 == zlib.crc32(np.array(row.token_ids, "<u4").tobytes())
        place += row.n_tokens
    assert sum(row.tokens for row in manifest.collect()) == place


def test_token_files_of_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    write_tokens(docs, str(tmp_path / "tokens"), default_tokenizer())
    assert read_tokens(spark, str(tmp_path / "tokens")).collect() == []
    assert read_manifest(spark, str(tmp_path / "tokens")).collect() == []


def test_folders_name_their_file_system():
    assert [open_folder(path)[1] for path in ("/a/b/", "file:///a/b", "file:/a/b", "dbfs:/a/b")] == ["/a/b", "/a/b", "/a/b", "/dbfs/a/b"]
