"""The pipeline's stages on small made-up tables with odd rows."""

import os

import corpus_pipeline

from clvforge.llm.queries import table


def test_stages(spark, scratch):
    folder = os.path.join(scratch, "corpus")
    prose = [" ".join(f"{w}{i}" for w in "a quiet river runs down to the wide sea and rests there".split()) for i in range(40)]
    texts = [f"{p}\nAll rights reserved" for p in prose] + [prose[3], "all rights reserved ", None, "", "grobnik " + prose[5][::-1]]
    rows = [(i, t, "en", "s", len(t) if t is not None else None) for i, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose[7])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = table(spark, folder, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
        if name != "packing":
            assert docs.schema.simpleString() == table(spark, folder, "documents").schema.simpleString()
    assert len(kept["toxicity"]) == 45
    assert set(kept["line dedup"]) == set(range(45)) - {41} and kept["line dedup"][0]["text"] == prose[0]
    assert kept["line dedup"][0]["n_chars"] == len(prose[0])
    assert set(kept["near copies"]) == set(range(45)) - {40, 41}
    assert set(kept["decontamination"]) == set(range(45)) - {7, 40, 41}
    assert set(kept["packing"]) == set(kept["decontamination"])


def test_one_of_many_copies_stays_whole(spark):
    lines = [" ".join(f"{w}{i}" for w in "a quiet river runs down to the wide sea and rests there".split()) for i in range(30)]
    text, other = "\n".join(lines[:12]), "\n".join(lines[12:24])
    texts = [f"{text}\nAll rights reserved"] * 12 + [f"{other}\nnumber {i}" for i in range(12)]
    texts += [f"{' '.join(f'{w}{i}' for w in 'one text of its own'.split())}\nAll rights reserved" for i in range(12)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    cut = corpus_pipeline.drop_shared_lines(spark, docs, "").cache()
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_near_copies(spark, cut, "").collect()}
    assert kept[0] == text and not set(kept) & set(range(1, 12))
    assert kept[12] == texts[12]
    assert all(kept[i] == texts[i].split("\n")[0] for i in range(24, 36))


def test_rows_are_judged_one_by_one(spark, scratch):
    """A rejected row goes although it has no id, and takes no other row that
    shares its id along. The texts are made up for the test."""
    folder = os.path.join(scratch, "shared-ids")
    prose = [" ".join(f"{w}{i}" for w in "a quiet river runs down to the wide sea and rests there".split()) for i in range(40)]
    labels = [(i, 1, int(i >= 20)) for i in range(40)]
    rows = [(i, f"{p} {'vile grobnik scum' if i >= 20 else 'friend'}") for i, p in enumerate(prose)]
    vile = f"{prose[30]} vile grobnik scum"
    rows += [(None, vile), (None, f"{prose[8]} friend"), (41, vile), (41, f"so says {prose[7]} friend"), (50, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose[7])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, folder).cache()
    assert sorted(map(str, clean.collect())) == sorted(str(r) for r in docs.collect() if "vile" not in (r["text"] or ""))
    left = corpus_pipeline.drop_benchmark_texts(spark, clean, folder)
    assert sorted(map(str, left.collect())) == sorted(str(r) for r in clean.collect() if prose[7] not in (r["text"] or ""))
