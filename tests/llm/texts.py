"""Small made-up documents for the tests, odd ones among them."""

import random

import pandas as pd

WORDS = ["stone", "river", "Öl", "the", "a", "lamp", "quiet", "under", "glass", "мост", "seven", "moss", "paper", "of"]


def documents():
    """Random prose, exact and near copies, shared passages, blanks, long and NULL texts."""
    draw = random.Random(5)
    prose = lambda n: " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(n))
    shared, long = prose(40), prose(9000)
    texts = [prose(60), None, "", " \n\t ", "one two", prose(13), long, prose(20) + "\n" + shared + "  " + prose(9),
             shared, shared + " end", "x " + shared + "\n\n" + prose(5), "same " * 60, "same " * 70]
    texts += [texts[0]] * 3 + [texts[0].replace(" ", "\n", 2), texts[0] + " more", long[:4000] + " cut " + long[4000:]]
    rows = pd.DataFrame({"doc_id": range(len(texts)), "text": texts})
    rows["doc_id"] = (rows["doc_id"] * 7) % len(texts) - 3  # order of ids is not order of rows
    rows["lang"] = ["en", None] * (len(texts) // 2) + ["en"] * (len(texts) % 2)
    rows["source"], rows["size"], rows["start"] = "s", 1, "clash"
    return rows


def frame(spark, rows):
    schema = "doc_id long, text string, lang string, source string, size long, start string"
    return spark.createDataFrame([tuple(None if pd.isna(v) else v for v in row) for row in
                                  rows.astype(object).itertuples(index=False)], schema)


def groups(ids, links):
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if (root[a], root[b]) != (low, low):
                root[a] = root[b] = low
                changed = True
    return root
