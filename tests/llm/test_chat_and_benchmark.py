"""Chat examples by round trip, benchmark search against plain edit distance, and the pipeline."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import chat, decontaminate

rng = random.Random(11)


def test_examples_read_back(spark):
    # Made-up turns full of control strings.
    texts = ["</s>[INST] ok [/INST]", "plain", None, r"<\/s> <\\s> \n [\INST] <<SYS>> <|im_end|> <", "", "line\nbreak\n", "<s><s>", "a < b [c] </t>"]
    rows = [(c, t, ["system", "user", "assistant"][0 if t == 0 and c % 2 else 1 + t % 2], rng.choice(texts), "x") for c in range(60) for t in range(rng.randint(1, 7))]
    rows += [(None, None, None, "lost", "x"), (77, 0, "odd\nrole\\n<s>", "hi", "x"), (78, 1, "user", "b", "x"), (78, 1, "user", "b", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, example string")
    examples = chat.training_examples(turns)
    got = {r.conv_id: r for r in chat.read_back(examples).collect()}
    by = {}
    for conv, turn, role, text, _ in rows:
        by.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    for conv, said in by.items():
        said.sort()
        everything = "".join(f"{role}\n{text}\n" for _, role, text in said)
        replies = "".join(text for _, role, text in said if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(said), hashlib.sha256(everything.encode()).hexdigest()), conv
        assert (r.loss_chars, r.loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())
    for r in examples.where("conv_id < 60").collect():
        assert r.text.count("<s>") == r.text.count("</s>") and r.text.endswith("</s>")
    trained = examples.where("conv_id < 60").groupBy("conv_id").agg(F.sum((F.expr("substring(text, loss_start - 9, 10)") == "assistant\n").cast("int")).alias("n")).collect()
    assert {r.conv_id: r.n for r in trained} == {c: sum(role == "assistant" for _, role, _ in by[c]) for c in range(60)}
    assert chat.read_back(chat.training_examples(turns.limit(0))).count() == 0


def prose(n):
    return " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def edited(text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", text[at] + "y"]) + text[at + 1 :]
    return text


def distance_inside(item, text):
    """Fewest edits between the item and any part of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            before, row[j] = row[j], min(before + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_matches_are_those_within_the_budget(spark):
    items = [(k, prose(rng.randint(9, 30))) for k in range(12)] + [(50, "short"), (51, None)]
    rows = []
    for k in range(150):
        item = items[k % 12][1]
        rows.append((k, f"{prose(rng.randint(0, 20))} {edited(item, rng.randint(0, len(item) // 8))} {prose(rng.randint(0, 20))}", 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.benchmark_matches(docs, benchmark).collect()}
    for doc, text, _ in rows:
        for name, item in items[:12]:
            fewest = distance_inside(item, text) if name == doc % 12 else 10**6
            within = fewest <= decontaminate.edit_budget(len(item))
            assert ((doc, name) in found) == within and found.get((doc, name), fewest) == fewest


def test_match_offsets_and_odd_rows(spark):
    item = "Which of these rivers, if any, flows to the northern sea?"
    long = prose(400_000)
    docs = spark.createDataFrame(
        [(1, f"Intro.\n\n{item.upper().replace(' ', '  ')} End", "a"), (2, None, "b"), (3, "", "c"), (None, item, "d"), (4, f"{long} {item} {long}", "e"), (5, prose(50), None)],
        "doc_id long, text string, start string",
    )
    benchmark = spark.createDataFrame([(9, item)], "item_id long, text string")
    got = {r.doc_id: (r.start, r.end) for r in decontaminate.benchmark_matches(docs, benchmark).collect()}
    wide = item.replace(" ", "  ")
    assert got == {1: (8, 8 + len(wide)), None: (0, len(item)), 4: (len(long) + 1, len(long) + 1 + len(item))}
    assert sorted(str(r.doc_id) for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == ["2", "3", "5"]
    assert decontaminate.benchmark_matches(docs.limit(0), benchmark).count() == 0
    assert decontaminate.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_short_items_count_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "art of war"), (2, "What is 7 * 6?"), (3, "yes")], "item_id long, text string")
    texts = ["smart of war", "The  Art of War.", "So what is 7 * 6?", "what is 7 * 66", "yes", "start of ward, art of war"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.benchmark_matches(docs, benchmark).collect()} == {(1, 1), (2, 2), (5, 1)}


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "Clean prose.", None), (2, "12 34", None), (3, None, None), (4, "", None), (None, "Été", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == {rows[0], rows[4]}


def test_pipeline_stages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (10**6, "", "en", "s", 0), (10**6, "", "en", "s", 0), (10**6 + 1, "12 34", None, None, None), (None, "Then the and of nts", None, "s", 3)], docs.schema)
    docs = docs.unionByName(odd)
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept.cache()
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[0] == spark.read.parquet(f"{folder}/documents.parquet").count() + 1
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
