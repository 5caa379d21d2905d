"""All stages of the corpus pipeline on a few made-up documents, read back from the packed sequences."""

import os
import random

import corpus_pipeline
from claimcost.llm import byte_pairs


def test_what_is_left_of_each_document(spark, tmp_path):
    draw = random.Random(9)
    prose = lambda n: " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(n))
    passage, first, second, third = prose(30), prose(80), prose(70), prose(60)
    texts = {1: first + " " + passage, 2: first + " " + passage,  # a copy
             3: second + " " + passage + " " + third,  # a passage that document 1 has
             4: prose(12) + " password = 'abcdefgh12345' " + prose(40),  # a made-up credential
             5: "too short", 6: "same words " * 60, 7: None, 8: " " * 1_000_000 + prose(30)}
    rows = [(i, text, "aa", "made up", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = byte_pairs.encoding(byte_pairs.rank_lines(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    parts = {}
    for row in sequences:
        for piece in row["pieces"]:
            ids = row["ids"][piece["offset"]:piece["offset"] + piece["length"]]
            parts.setdefault(piece["doc_id"], []).append((piece["start"], ids))
    found = {i: tokenizer.decode([x for _, ids in sorted(own) for x in ids][:-1]) for i, own in parts.items()}
    assert found == {1: texts[1], 3: second + " " + third, 4: texts[4].replace("password = 'abcdefgh12345", "<secret>"), 8: texts[8]}
