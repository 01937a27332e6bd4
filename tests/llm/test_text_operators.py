import hashlib
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablewise.llm.decontamination import find_benchmark_matches
from tablewise.llm.language import ContextTree, document_language_query, fit_languages, predict_language
from tablewise.llm.packing import bucket_lengths, pack_by_length
from tablewise.llm.quality import grade_texts, train_quality
from tablewise.llm.repetition import judge_repetition
from tablewise.llm.secrets import find_secrets, scan_secrets
from tablewise.llm.sharding import shard_by_bytes
from tablewise.llm.token_trees import Edit, build_token_trees, edit_documents
from tablewise.llm.tokens import encoding, rank_path
from tablewise.llm.words import text_slices

ODD_TEXTS = [None, "", " ", "\n", "a", "é日", "a b " * 20000, "same", "same"]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, very long and repeated texts, beside columns named like results."""
    rows = [(i, t, 1, "x") for i, t in enumerate(ODD_TEXTS)] + [(8, "same", 1, "x"), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int, kept string")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_shards_are_contiguous_and_balanced(spark, odd, nothing):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(2000)], "doc_id long, text string")
    made = shard_by_bytes(docs).toPandas().sort_values("doc_id")
    assert made["shard"].is_monotonic_increasing and set(made["shard"]) == set(range(8))
    sizes = made.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 100
    for _, part in made.groupby("shard"):
        assert part["slot"].tolist() == list(range(len(part)))
    assert shard_by_bytes(odd).count() == odd.count()
    assert shard_by_bytes(nothing).count() == 0


def test_places_hold_when_partitions_are_merged(spark):
    docs = spark.createDataFrame([(i, "word " * (i % 50)) for i in range(2000)], "doc_id long, text string").repartition(8)
    for place in (shard_by_bytes, lambda d: pack_by_length(d, buckets=4, batch_tokens=512)):
        made = place(docs)
        rows = sorted(made.collect())
        assert sorted(made.coalesce(1).collect()) == sorted(made.limit(0).union(made).collect()) == rows
        assert sorted(spark.range(5).select(*(F.lit(None).alias(c) for c in made.columns)).union(made).where("doc_id IS NOT NULL").collect()) == rows
    assert len({(r["bucket"], r["batch"], r["place"]) for r in rows}) == 2000


def test_shards_equal_those_of_one_running_sum(spark):
    pick = random.Random(8)
    rows = [(i, pick.choice([None, "", "é" * pick.randint(1, 30), "abc" * pick.randint(1, 9)])) for i in range(400)]
    size = lambda text: len((text or "").encode()) + 1
    total, before, slots, want = sum(size(t) for _, t in rows), 0, Counter(), []
    for i, text in rows:
        shard = (2 * before + size(text)) * 8 // (2 * total)
        want.append((i, size(text), None if text is None else zlib.crc32(text.encode()), "bytes", shard, slots[shard], None))
        before, slots[shard] = before + size(text), slots[shard] + 1
    assert sorted(tuple(r) for r in shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()) == want


def test_bucket_lengths_are_optimal():
    pick = random.Random(1)
    for _ in range(60):
        histogram = {pick.randint(1, 60): pick.randint(1, 9) for _ in range(pick.randint(1, 14))}
        lengths, k = sorted(histogram), pick.randint(1, 5)

        def padded(ends):
            return sum(n * min(e for e in ends if e >= x) for x, n in histogram.items())

        best = {(0, 0): 0}
        for j in range(1, len(lengths) + 1):
            for b in range(1, k + 1):
                costs = [best[i, b - 1] + lengths[j - 1] * sum(histogram[x] for x in lengths[i:j]) for i in range(j) if (i, b - 1) in best]
                if costs:
                    best[j, b] = min(costs)
        ends = bucket_lengths(histogram, k)
        assert len(ends) <= k and padded(ends) == min(best[len(lengths), b] for b in range(1, k + 1) if (len(lengths), b) in best)


def test_batches_keep_the_token_budget(odd, nothing):
    made = pack_by_length(odd, buckets=3, batch_tokens=64).toPandas()
    assert len(made) == odd.count() and (made["n_tokens"] <= made["padded_length"]).all()
    batches = made.groupby(["bucket", "batch"]).agg(rows=("place", "size"), length=("padded_length", "first"))
    assert ((batches["rows"] == 1) | (batches["rows"] * batches["length"] <= 64)).all()
    assert pack_by_length(nothing).count() == 0


def test_secret_spans(spark, odd, nothing):
    # Made-up credentials for this test.
    random_run = "".join(random.Random(5).choices("ABCDEFabcdefghijkmnopqXYZ0123456789", k=40))
    text = f"é API_KEY = 'abc12345' AKIA{'Q7' * 8} {'0f' * 20} {random_run} 123e4567-e89b-12d3-a456-426614174000 internationalization_of_words token: short"
    row = scan_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    spans = [s.split(":") for s in row["spans"].split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("assign", "API_KEY = 'abc12345"),
        ("access", "AKIA" + "Q7" * 8),
        ("hex", "0f" * 20),
        ("random", random_run),
    ]
    assert row["base_sha256"] == hashlib.sha256(",".join(":".join(s) for s in spans[:3]).encode()).hexdigest()
    assert scan_secrets(odd).where("spans != ''").count() == 0
    assert scan_secrets(nothing).count() == 0


def test_random_strings_of_one_case_and_inside_names():
    # Made-up keys for this test.
    pick, encode = random.Random(7), encoding(rank_path()).encode_ordinary
    key, lower = ("".join(pick.choices(letters, k=40)) for letters in (string.ascii_letters + string.digits, string.ascii_lowercase))
    known = "123E4567-e89b-12d3-a456-426614174000"
    cases = {
        lower: [lower],
        lower.upper(): [lower.upper()],
        f"api/documentation/reference/download/internationalization/{key}": [key],
        f"production-database-password-{key[:9]}/{key[9:]}-for-internal-documentation": [f"{key[:9]}/{key[9:]}"],
        f"documentation/{key}/internationalization/reference/documentation/{lower}": [key, lower],
        f"{'0f' * 20}/documentation/reference/download/internationalization/{key}": ["0f" * 20, key],
        f"documentation/reference/v2/{known}/download": [],
        "internationalization_of_words/and-their-documentation": [],
    }
    assert {text: [text[a:b] for a, _, b in find_secrets(text, encode)] for text in cases} == cases


def test_repetition_counts_equal_brute_force(spark, odd, nothing):
    pick = random.Random(2)
    texts = ["".join(pick.choice(["a", "b", "é#", "日"]) + pick.choice(" \n") for _ in range(pick.randint(0, 50))) for _ in range(200)]
    made = judge_repetition(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in made:
        text = texts[row["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        hit = {k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(hit))
        assert (row["n_symbols"], row["n_dup_lines"]) == (text.count("#"), len(lines) - len(set(lines)))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(hit) > 30 * len(words))
    assert judge_repetition(odd).where("kept").count() == 0
    assert judge_repetition(nothing).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_benchmark_words_equal_brute_force(spark, odd, nothing, block_bytes):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    pick = random.Random(3)
    make = lambda n: "".join(pick.choice(["a", "B", "é", "日1"]) + pick.choice(" \n-") for _ in range(n))
    items = [(i, make(pick.randint(0, 9))) for i in range(12)] + [(99, None)]
    docs = [(i, make(pick.randint(0, 40))) for i in range(150)] + [(150, None)]
    table = spark.createDataFrame(items, "item_id long, text string")
    made = find_benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), table, 5, block_bytes=block_bytes)
    for row in made.collect():
        own, hit, met = words(docs[row["doc_id"]][1]), set(), set()
        for i, text in items:
            item = words(text)
            width = min(5, len(item))
            for a in range(len(item) - width + 1 if item else 0):
                for b in range(len(own) - width + 1):
                    if own[b : b + width] == item[a : a + width]:
                        hit.update(range(b, b + width))
                        met.add(str(i))
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(own), len(hit), sorted(met))
        assert row["items_sha256"] == hashlib.sha256(",".join(sorted(met)).encode()).hexdigest()
    assert find_benchmark_matches(odd, table.limit(0)).where("contaminated").count() == 0
    assert find_benchmark_matches(nothing, table).count() == 0


def test_token_counts_follow_edits(spark, odd, nothing):
    encode = encoding(rank_path()).encode_ordinary

    def edits(text):
        pick = random.Random(len(text))
        starts = sorted(pick.sample(range(len(text) + 1), min(3, len(text) + 1)))
        return [Edit(a, min(len(text), a + 2), pick.choice(["", " ", "new words", "\n"])) for a in starts]

    for row in edit_documents(build_token_trees(odd), edits).collect():
        assert row["n_tokens"] == len(encode(row["text"] or ""))
    assert edit_documents(build_token_trees(nothing), edits).count() == 0


def test_language_of_held_out_texts(spark, odd, nothing):
    pick = random.Random(4)
    syllables = {"x": ["ka", "to", "mi"], "y": ["sch", "ei", "kt"], "z": ["だ", "よ", "ね"]}
    rows = [(i, " ".join("".join(pick.choices(syllables[g], k=3)) for _ in range(6)), g) for i in range(300) for g in "xyz"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 200"))
    made = {(r["doc_id"], r["lang"], r["lang_pred"]) for r in predict_language(docs.where("doc_id >= 200"), model, ("doc_id", "lang")).collect()}
    assert all(a == b for _, a, b in made)
    told = {r["doc_id"]: r["lang_pred"] for r in predict_language(odd, model).collect()}
    assert [told[i] for i in range(4)] == ["und"] * 4
    assert {r["lang_pred"] for r in predict_language(odd, fit_languages(nothing)).collect()} == {"und"}


def test_languages_code_repeated_text_once(spark, monkeypatch):
    model = fit_languages(spark.createDataFrame([("the cat sat", "en"), ("die Katze saß", "de")], "text string, lang string"))
    texts = ["the Katze", None, "", "saß the cat", "99"]
    (once,), (often,) = text_slices(pa.array(texts)), text_slices(pa.array(texts * 1000))
    want, coded, code = model.code_lengths(once), [], ContextTree.code_lengths
    monkeypatch.setattr(ContextTree, "code_lengths", lambda tree, grams: coded.append(len(grams)) or code(tree, grams))
    assert (model.code_lengths(often) == np.tile(want, 1000)).all() and (want[:, [1, 2]] == 0).all()
    assert len(coded) == 2 and max(coded) < 30


def test_a_large_language_leaves_a_small_one_its_tree(spark):
    pick = random.Random(9)
    noise = lambda letters, n: "".join(pick.choices(letters, k=n))
    rows = [(i, noise("abcdefghijklmnop", 2000), "large") for i in range(300)] + [(1000 + i, noise("abcd", 40), "small") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    alone = fit_languages(docs.where("lang = 'small'"), max_nodes=600).trees[0]
    model = fit_languages(docs, max_nodes=600)
    assert all(len(x) for x in alone.grams) and max(sum(len(x) for x in tree.grams) for tree in model.trees) <= 857
    assert all((a == b).all() for a, b in zip(alone.grams, model.trees[1].grams, strict=True))
    asked = [(i, noise("abcd", 60), None) for i in range(50)] + [(100 + i, noise("abcdefghijklmnop", 60), None) for i in range(50)]
    told = predict_language(spark.createDataFrame(asked, docs.schema), model).collect()
    assert all(r["lang_pred"] == ("small" if r["doc_id"] < 100 else "large") for r in told)


def test_held_out_documents_teach_nothing(spark, scratch):
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 4 == 2]
    rows = [(i, "ka to mi " * 5, "secret" if i in held else "open") for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    made = document_language_query(spark, scratch).collect()
    assert sorted(r["doc_id"] for r in made if r["held_out"]) == held
    assert {r["lang_pred"] for r in made} == {"open"}


def test_grades_of_held_out_texts(spark, odd, nothing):
    pick = random.Random(6)
    marks = {0: ["awful", "nasty"], 1: ["meh", "dull"], 2: ["fine", "good"]}
    rows = [(i, " ".join([*pick.choices(["the", "a", "of", "and"], k=30), pick.choice(marks[i % 3])]), i % 3) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = train_quality(docs, docs.where("doc_id < 600").select("doc_id", "grade"))
    made = grade_texts(docs.where("doc_id >= 600"), model).toPandas()
    assert (made["kept"] == (made["doc_id"] % 3 == 2)).mean() > 0.98
    assert (np.diff(made.groupby(made["doc_id"] % 3)["expected_grade"].mean()) > 0.3).all()
    assert grade_texts(odd, model).count() == odd.count()
    assert model.chances(pa.array([], pa.string())).shape == (0, 2)
    assert grade_texts(odd, train_quality(nothing, docs.select("doc_id", "grade").limit(0))).count() == odd.count()
