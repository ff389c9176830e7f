"""Activity analytics over the forum tables.

Counts are over distinct ids where repeated deliveries must count once: the
deduplication is a partial aggregation on the id before the per-group count,
so a hot post only ever meets pre-reduced rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dumpling.functions.columns import floor_seconds_between, tag_set, utc_date, utc_month, utc_year
from dumpling.session import positive_int


def _distinct_votes(votes: DataFrame, *cols: str) -> DataFrame:
    """One row per vote Id; copies of an Id are identical, so any copy will do."""
    return votes.select("Id", *cols).dropDuplicates(["Id"])


def _distinct_questions(posts: DataFrame, *cols: str) -> DataFrame:
    return posts.where(F.col("PostTypeId") == 1).select("Id", *cols).dropDuplicates(["Id"])


def _answer_parents(posts: DataFrame) -> DataFrame:
    """Distinct ParentIds of answer rows."""
    return posts.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull()).select(F.col("ParentId").alias("Id")).distinct()


def votes_per_day(votes: DataFrame) -> DataFrame:
    v = _distinct_votes(votes, "VoteTypeId", "CreationDate")
    return v.groupBy(utc_date("CreationDate").alias("Day")).agg(
        F.count(F.lit(1)).alias("Votes"),
        F.count_if(F.col("VoteTypeId") == 2).alias("UpVotes"),
        F.count_if(F.col("VoteTypeId") == 3).alias("DownVotes"),
    )


def questions_per_month(posts: DataFrame) -> DataFrame:
    q = _distinct_questions(posts, "CreationDate", "ClosedDate")
    answered = _answer_parents(posts).withColumn("_a", F.lit(True))
    q = q.join(answered, "Id", "left")
    return q.groupBy(utc_month("CreationDate").alias("Month")).agg(
        F.count(F.lit(1)).alias("Questions"),
        F.count("_a").alias("Answered"),
        F.count("ClosedDate").alias("Closed"),
    )


def answer_latency(posts: DataFrame) -> DataFrame:
    first = (
        posts.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull())
        .groupBy(F.col("ParentId").alias("Id"))
        .agg(F.min("CreationDate").alias("FirstAnswerAt"))
    )
    q = _distinct_questions(posts, "CreationDate")
    out = q.join(first, "Id")
    return out.select("Id", "FirstAnswerAt", floor_seconds_between("FirstAnswerAt", "CreationDate").alias("Seconds"))


def unanswered_questions(posts: DataFrame) -> DataFrame:
    q = _distinct_questions(posts, "CreationDate", "Title", "Tags", "ClosedDate").where(F.col("ClosedDate").isNull())
    return q.join(_answer_parents(posts), "Id", "left_anti").select("Id", "CreationDate", "Title", "Tags")


def top_voted_questions(posts: DataFrame, votes: DataFrame, n=10) -> DataFrame:
    n = positive_int(n, "n")
    up = (
        _distinct_votes(votes.where(F.col("VoteTypeId") == 2), "PostId")
        .groupBy(F.col("PostId").alias("Id"))
        .agg(F.count(F.lit(1)).alias("UpVotes"))
    )
    q = _distinct_questions(posts, "Title").join(up, "Id", "left").fillna(0, ["UpVotes"])
    top = q.orderBy(F.desc("UpVotes"), "Id").limit(n)
    w = Window.orderBy(F.desc("UpVotes"), "Id")
    return top.select(F.row_number().over(w).alias("Rank"), "Id", "Title", F.col("UpVotes").cast("long"))


def top_commenters(comments: DataFrame, n=10) -> DataFrame:
    n = positive_int(n, "n")
    c = comments.where(F.col("UserId").isNotNull()).select("Id", "UserId", "PostId").dropDuplicates(["Id"])
    per = c.groupBy("UserId").agg(F.count(F.lit(1)).alias("Comments"), F.countDistinct("PostId").alias("Posts"))
    top = per.orderBy(F.desc("Comments"), "UserId").limit(n)
    w = Window.orderBy(F.desc("Comments"), "UserId")
    return top.select(F.row_number().over(w).alias("Rank"), "UserId", "Comments", "Posts")


def question_tags(posts: DataFrame, *cols: str) -> DataFrame:
    """One row per distinct question and lower-cased tag."""
    q = _distinct_questions(posts, "Tags", *cols)
    return q.select("Id", *cols, F.explode(tag_set("Tags")).alias("Tag"))


def tag_question_counts(posts: DataFrame) -> DataFrame:
    qt = question_tags(posts, "ClosedDate")
    return qt.groupBy("Tag").agg(F.count(F.lit(1)).alias("Questions"), F.count("ClosedDate").alias("Closed"))


def tag_activity(posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    qt = question_tags(posts)
    answers = (
        posts.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull())
        .select("Id", "ParentId")
        .dropDuplicates(["Id"])
    )
    at = answers.join(qt.select(F.col("Id").alias("ParentId"), "Tag"), "ParentId").select("Id", "Tag")
    tag_posts = qt.select("Id", "Tag", F.lit(1).alias("q")).unionByName(at.select("Id", "Tag", F.lit(0).alias("q"))).distinct()
    # Children are reduced to one count per post first, so a hot post costs one row per tag.
    cpp = comments.select("Id", "PostId").dropDuplicates(["Id"]).groupBy(F.col("PostId").alias("Id")).agg(F.count(F.lit(1)).alias("c"))
    vpp = _distinct_votes(votes, "PostId").groupBy(F.col("PostId").alias("Id")).agg(F.count(F.lit(1)).alias("v"))
    tp = tag_posts.join(cpp, "Id", "left").join(vpp, "Id", "left")
    return tp.groupBy("Tag").agg(
        F.sum("q").cast("long").alias("Questions"),
        F.sum(1 - F.col("q")).cast("long").alias("Answers"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("Comments"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("Votes"),
    )


def tag_daily_activity(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Per tag and UTC day: questions asked, answers posted to them, and distinct votes on both.

    Votes are counted per post and day before they meet the tag table, so a post holding a large
    share of all votes costs one row per day and tag, not one per vote. The three measures are
    unioned as partial rows and summed in one aggregation instead of outer-joining three tables.
    """
    qt = question_tags(posts, "CreationDate")
    tags = qt.select("Id", "Tag")
    answers = (
        posts.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull())
        .select("Id", "ParentId", "CreationDate")
        .dropDuplicates(["Id"])
    )
    answer_tags = answers.join(tags.withColumnRenamed("Id", "ParentId"), "ParentId").select("Id", "CreationDate", "Tag")
    post_tags = tags.unionByName(answer_tags.select("Id", "Tag")).distinct()
    per_post_day = _distinct_votes(votes, "PostId", "CreationDate").groupBy(
        F.col("PostId").alias("Id"), utc_date("CreationDate").alias("Day")
    ).agg(F.count(F.lit(1)).alias("v"))
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    asked = qt.select("Tag", utc_date("CreationDate").alias("Day"), one.alias("q"), zero.alias("a"), zero.alias("v"))
    answered = answer_tags.select("Tag", utc_date("CreationDate").alias("Day"), zero.alias("q"), one.alias("a"), zero.alias("v"))
    voted = per_post_day.join(post_tags, "Id").select("Tag", "Day", zero.alias("q"), zero.alias("a"), F.col("v").cast("long"))
    return asked.unionByName(answered).unionByName(voted).groupBy("Tag", "Day").agg(
        F.sum("q").alias("Questions"), F.sum("a").alias("Answers"), F.sum("v").alias("Votes")
    )


def tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Pairs of different tags on the same question; a question has at most a handful of tags."""
    q = _distinct_questions(posts, "Tags").select("Id", F.array_sort(tag_set("Tags")).alias("t"))
    a = q.select("Id", "t", F.posexplode("t").alias("i", "TagA"))
    pairs = a.select("Id", "TagA", F.explode(F.slice("t", F.col("i") + 2, F.size("t"))).alias("TagB"))
    return pairs.groupBy("TagA", "TagB").agg(F.count(F.lit(1)).alias("Questions"))


def tag_case_variants(posts: DataFrame) -> DataFrame:
    from dumpling.functions.columns import written_tags

    q = _distinct_questions(posts, "Tags")
    used = q.select("Id", F.explode(F.array_distinct(written_tags("Tags"))).alias("Variant"))
    per = used.groupBy("Variant").agg(F.count(F.lit(1)).alias("Questions")).withColumn("Tag", F.lower("Variant"))
    multi = per.groupBy("Tag").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("Tag")
    return per.join(multi, "Tag", "left_semi").select("Tag", "Variant", "Questions")


def user_activity_summary(users: DataFrame, posts: DataFrame, comments: DataFrame, votes: DataFrame) -> DataFrame:
    ids = users.select(F.col("Id").alias("UserId")).distinct()
    p = posts.where(F.col("PostTypeId").isin(1, 2) & F.col("OwnerUserId").isNotNull()).select("Id", "PostTypeId", "OwnerUserId").distinct()
    pa = p.groupBy(F.col("OwnerUserId").alias("UserId")).agg(
        F.countDistinct(F.when(F.col("PostTypeId") == 1, F.col("Id"))).alias("Questions"),
        F.countDistinct(F.when(F.col("PostTypeId") == 2, F.col("Id"))).alias("Answers"),
    )
    ca = comments.where(F.col("UserId").isNotNull()).select("Id", "UserId").dropDuplicates(["Id"]).groupBy("UserId").agg(F.count(F.lit(1)).alias("Comments"))
    va = votes.where(F.col("UserId").isNotNull()).select("Id", "UserId").dropDuplicates(["Id"]).groupBy("UserId").agg(F.count(F.lit(1)).alias("VotesCast"))
    out = ids.join(pa, "UserId", "left").join(ca, "UserId", "left").join(va, "UserId", "left")
    return out.select("UserId", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("Questions", "Answers", "Comments", "VotesCast")])


def vote_type_breakdown(votes: DataFrame) -> DataFrame:
    v = _distinct_votes(votes, "PostId", "VoteTypeId", "BountyAmount")
    out = v.groupBy("PostId").agg(
        F.count(F.lit(1)).alias("Votes"),
        F.count_if(F.col("VoteTypeId") == 2).alias("UpVotes"),
        F.count_if(F.col("VoteTypeId") == 3).alias("DownVotes"),
        F.count_if(F.col("VoteTypeId") == 5).alias("Favorites"),
        F.coalesce(F.sum(F.when(F.col("VoteTypeId") == 8, F.col("BountyAmount"))), F.lit(0)).cast("long").alias("BountyTotal"),
    )
    return out.withColumn("Net", (F.col("UpVotes") - F.col("DownVotes")).cast("long"))


def post_vote_counts(votes: DataFrame) -> DataFrame:
    return votes.groupBy("PostId").agg(F.count(F.lit(1)).alias("VoteCount"))


def post_comment_lists(posts: DataFrame, comments: DataFrame) -> DataFrame:
    from dumpling.operators.relations import attach_comments

    ids = posts.select("Id").distinct()
    return attach_comments(ids, comments).select("Id", "CommentCount_Comment", "Comments")


def comments_json(posts: DataFrame, comments: DataFrame) -> DataFrame:
    from dumpling.functions.text import comments_to_json

    lists = post_comment_lists(posts, comments)
    return lists.select("Id", comments_to_json("Comments").alias("CommentsJson"))


def question_threads(posts: DataFrame, comments: DataFrame) -> DataFrame:
    q = _distinct_questions(posts, "Title", "AcceptedAnswerId")
    answers = posts.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull()).select("Id", "ParentId").distinct()
    aid = answers.groupBy(F.col("ParentId").alias("Id")).agg(F.array_sort(F.collect_set("Id")).alias("AnswerIds"))
    # Comment ids are reduced per post first, then routed to the post's question.
    cpost = comments.select("Id", "PostId").distinct()
    owner_q = q.select(F.col("Id").alias("PostId"), F.col("Id").alias("Q")).unionByName(
        answers.select(F.col("Id").alias("PostId"), F.col("ParentId").alias("Q"))
    )
    routed = cpost.join(owner_q, "PostId").select("Q", "Id").distinct()
    cid = routed.groupBy(F.col("Q").alias("Id")).agg(F.array_sort(F.collect_list("Id")).alias("CommentIds"))
    out = q.join(aid, "Id", "left").join(cid, "Id", "left")
    empty = F.array().cast("array<bigint>")
    out = out.withColumn("AnswerIds", F.coalesce("AnswerIds", empty)).withColumn("CommentIds", F.coalesce("CommentIds", empty))
    present = F.coalesce(F.array_contains("AnswerIds", F.col("AcceptedAnswerId")), F.lit(False))
    return out.select("Id", "Title", "AnswerIds", "CommentIds", present.alias("AcceptedIsPresent"))


def late_votes(votes: DataFrame, limit_seconds: int = 172_800) -> DataFrame:
    v = _distinct_votes(votes, "PostId", "CreationDate", "ArrivedAt")
    delay = floor_seconds_between("ArrivedAt", "CreationDate")
    late = F.unix_micros("ArrivedAt") > F.unix_micros("CreationDate") + F.lit(limit_seconds * 1_000_000)
    return v.where(late).select("Id", "PostId", "CreationDate", "ArrivedAt", delay.alias("DelaySeconds"))


def votes_dedup(votes: DataFrame) -> DataFrame:
    return votes.dropDuplicates(["Id"]).select("Id", "PostId", "VoteTypeId", "UserId", "BountyAmount", "CreationDate", "ArrivedAt")


def write_votes_dedup(votes: DataFrame, path: str) -> str:
    votes_dedup(votes).write.parquet(path)
    return path


def first_n_posts(posts: DataFrame, n=100) -> DataFrame:
    from dumpling.operators.sampling import first_rows

    cols = ["Id", "PostTypeId", "CreationDate", "Title", "OwnerUserId"]
    # Repeated rows are identical, so ordering by all listed columns is deterministic.
    top = first_rows(posts.select(*cols), n, cols)
    return top.select("Pos", *cols)


def bernoulli_sample(posts: DataFrame, fraction=0.01, seed=42) -> DataFrame:
    from dumpling.operators.sampling import bernoulli_keys

    q = _distinct_questions(posts, "CreationDate", "Title")
    return bernoulli_keys(q, fraction, seed).select("Id", "CreationDate", "Title")


def stratified_question_sample(posts: DataFrame, k=20, seed=42) -> DataFrame:
    from dumpling.operators.sampling import ranked_sample

    q = _distinct_questions(posts, "CreationDate").select("Id", utc_year("CreationDate").alias("Year"))
    out = ranked_sample(q, k, seed, strata=["Year"])
    return out.select("Year", "Id", F.col("Rank").cast("int"))


def code_blocks(posts: DataFrame) -> DataFrame:
    from dumpling.functions.text import CODE_PATTERN

    p = posts.select("Id", "Body").dropDuplicates(["Id"])
    spans = F.regexp_extract_all(F.coalesce("Body", F.lit("")), F.lit(CODE_PATTERN), 1)
    out = p.select("Id", F.posexplode(spans).alias("p", "Code"))
    return out.select("Id", (F.col("p") + 1).cast("int").alias("Pos"), "Code")


def body_plain_text(posts: DataFrame) -> DataFrame:
    from dumpling.functions.text import html_to_text

    p = posts.select("Id", "Body").dropDuplicates(["Id"])
    text = html_to_text("Body")
    out = p.select("Id", text.alias("PlainText"))
    words = F.when(F.col("PlainText") == "", F.lit(0)).otherwise(F.size(F.split("PlainText", " ")))
    return out.select("Id", "PlainText", words.cast("long").alias("Words"))
