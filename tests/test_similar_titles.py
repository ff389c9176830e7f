"""Similar titles against a comparison of all pairs. All titles are made up for the test."""

import random

from dumpling.plans import similar_titles
from dumpling.plans.similar_titles import answered_elsewhere


def test_titles_of_few_words_are_all_found_and_few_others_compared(spark, monkeypatch):
    pick, posts, words = random.Random(3), [], {}
    for i in range(900):
        words[i] = {f"w{min(int(pick.paretovariate(0.6)), 60)}" for _ in range(pick.randint(0, 12))}
        posts.append((i, 1, None, " ".join(words[i]).title() or None, None))
        if i % 3:
            posts.append((10_000 + i, 2, i, None, None))
    compared, keys = [], similar_titles._keys

    def counted(titles, least, waits):
        compared.append(kept := keys(titles, least, waits).cache())
        return kept

    monkeypatch.setattr(similar_titles, "_keys", counted)
    table = spark.createDataFrame(posts * 2, "Id long, PostTypeId int, ParentId long, Title string, ClosedDate timestamp")
    for k in (3, 900):
        found = {(r.Id, r.Position): (r.AnsweredId, r.Likeness) for r in answered_elsewhere(table, k).collect()}
        wanted = {}
        for i in range(0, 900, 3):
            like = [(-len(words[i] & words[j]) / len(words[i] | words[j]), j) for j in range(900) if j % 3 and words[i] and words[j]]
            wanted |= {(i, n): (j, -x) for n, (x, j) in enumerate(sorted(x for x in like if x[0] <= -0.5)[:k], 1)}
        assert found == wanted
    mine, theirs = compared[-2:]
    assert mine.join(theirs.withColumnRenamed("title", "other"), "key").select("title", "other").distinct().count() < 2 * len(wanted)
