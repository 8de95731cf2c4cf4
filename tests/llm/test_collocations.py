import re
from collections import Counter, defaultdict

from parcelframe.llm import collocations


def brute(rows, least=10, covered=50, best=2000):
    """Count all phrases of (text, language) rows and score them in whole numbers."""
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = defaultdict(int)
        for p, a in frequent.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longer[part] = max(longer[part], a)
        found = []
        for p, a in frequent.items():
            if not longer.get(p) or 100 * longer[p] < covered * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:best], 1)]
    return sorted(out)


def test_phrases_of_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text", "lang").collect()
    assert sorted(map(tuple, collocations.document_collocations(spark, f"{data_root}/sf0.01").collect())) == brute(map(tuple, docs))


def test_cut_stripes_and_odd_rows(spark, monkeypatch):
    # Made-up texts: a frequent pair with many successors, repeated words, ties, odd white space and no words.
    rows = [("of the " + " of the ".join(f"w{i % 37} x\ty" for i in range(300)), "en")]
    rows += [("a a a a", None), ("A  a a. b c\x0bb c;", "und"), (None, "en"), ("", None), (" \t.,", "de"), ("é É é É", "fr")] * 6
    docs = spark.createDataFrame([(t, lang, 1) for t, lang in rows], "text string, lang string, times int").repartition(3)
    found = lambda **options: sorted(map(tuple, collocations.collocations(docs, **options).collect()))
    assert found() == brute(rows)
    monkeypatch.setattr(collocations, "HOT", 20)
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 50)
    assert found(least=3, covered=80, best=5) == brute(rows, 3, 80, 5)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    from pyspark.sql import functions as F
    cases = [(999_999_999_999, 999_999_999_999, 10**12 - 1), (123_456_789_012, 10**12 + 7, 10**12 + 9), (10, 10, 10)]
    got = spark.createDataFrame(cases, "a long, l long, r long").select(collocations._score(F.col("a"), F.col("l"), F.col("r"))).collect()
    assert [r[0] for r in got] == [1_000_000 * a * a // (l * r) for a, l, r in cases]
