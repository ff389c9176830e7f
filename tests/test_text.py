"""HTML to text, code spans and JSON cells against plain-Python versions."""

import json
import re

import pyarrow.parquet as pq

from dumpling.plans import analytics as A


def plain_text(body: str) -> str:
    no_tags = re.sub(r"<[^>]*>", "", body or "")

    def dec(m):
        name = m.group(1)
        named = {"lt": "<", "gt": ">", "amp": "&", "quot": '"', "#39": "'"}
        if name in named:
            return named[name]
        if name.startswith("#x") or name.startswith("#X"):
            return chr(int(name[2:], 16))
        return chr(int(name[1:]))

    decoded = re.sub(r"&(lt|gt|amp|quot|#39|#[0-9]+|#[xX][0-9a-fA-F]+);", dec, no_tags)
    return re.sub(r"\s+", " ", decoded).strip()


def test_body_plain_text_matches_python(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r["Id"]: (r["PlainText"], r["Words"]) for r in A.body_plain_text(spark.read.parquet(f"{folder}/forum_posts.parquet")).collect()}
    posts = pq.read_table(f"{folder}/forum_posts.parquet").to_pandas().drop_duplicates("Id")
    for i, body in zip(posts.Id, posts.Body):
        t = plain_text(body)
        assert got[i] == (t, len(t.split(" ")) if t else 0), i


def test_entities_decode_once(spark):
    df = spark.createDataFrame([(1, "<p>a &amp;lt; b &#38;amp; &#x1F642; &#233;</p>\n<code>x</code>")], "Id long, Body string")
    assert A.body_plain_text(df).first()["PlainText"] == "a &lt; b &amp; \U0001F642 é x"


def test_code_blocks_match_python(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = sorted(tuple(r) for r in A.code_blocks(spark.read.parquet(f"{folder}/forum_posts.parquet")).collect())
    posts = pq.read_table(f"{folder}/forum_posts.parquet").to_pandas().drop_duplicates("Id")
    want = []
    for i, body in zip(posts.Id, posts.Body):
        for n, code in enumerate(re.findall(r"(?s)<code(?:\s[^>]*)?>(.*?)</code>", body or "")):
            want.append((i, n + 1, code))
    assert got == sorted(want)


def test_comments_json_round_trips(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    posts = spark.read.parquet(f"{folder}/forum_posts.parquet")
    comments = spark.read.parquet(f"{folder}/forum_comments.parquet")
    out = {r["Id"]: json.loads(r["CommentsJson"]) for r in A.comments_json(posts, comments).collect()}
    pc = pq.read_table(f"{folder}/forum_comments.parquet").to_pandas().sort_values("Id", kind="stable")
    for pid, arr in list(out.items())[:300]:
        mine = pc[pc.PostId == pid]
        assert [c["Id"] for c in arr] == mine.Id.tolist()
        for c, (_, row) in zip(arr, mine.iterrows()):
            assert list(c) == ["Id", "PostId", "Score", "Text", "CreationDate", "UserId", "UserDisplayName"]
            assert c["Text"] == row.Text
            assert c["CreationDate"] == row.CreationDate.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
