"""The pipeline from made-up documents to a mix: every stage takes out what it should and nothing else."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [a + b + c for a in "ba de fi go lu".split() for b in "ra se ti no ku".split() for c in "mel dop".split()]


def sentence(seed: int, words: int) -> str:
    choose = random.Random(seed)
    return " ".join(choose.choice(WORDS) for _ in range(words))


def test_every_stage_takes_effect(spark, scratch):
    item, shared = sentence(900, 30), sentence(901, 40)
    texts = {i: sentence(i, 60) for i in range(120)}
    texts |= {i: " ".join(f"{word} zorgvlam" for word in sentence(i, 30).split()) for i in range(200, 260)}    # "toxic"
    texts |= {300: texts[7], 301: f"{sentence(301, 30)} {shared} {sentence(302, 30)}", 302: f"{sentence(303, 50)} {shared}",
              303: f"{sentence(304, 30)} {item} {sentence(305, 30)}"}
    toxic = set(range(200, 260))
    rows = [(i, text, "en", "ab"[i % 2], len(text), -i, i) for i, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, n_words int, place int"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    corpus_pipeline.run(spark, scratch).createOrReplaceTempView("mixed")
    found = {r["doc_id"]: r for r in spark.table("mixed").collect()}
    stay = texts.keys() - toxic - {300, 303}
    texts[302] = sentence(303, 50)
    whole = {i for i, r in found.items() if r["copies"] >= 1}
    assert whole == found.keys() and found.keys() <= stay
    assert all((r["text"], r["n_chars"], r["n_words"], r["place"]) == (texts[i], len(texts[i]), -i, i) for i, r in found.items())
    taken = sum(r["copies"] * r["size"] for r in found.values())
    assert abs(taken - sum(len(texts[i].split()) for i in stay)) <= 60
