"""Model-based jobs: held-out quality of the classifier and the shape of the other scores."""

import random

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from trendlens.operators import authenticity
from trendlens.sources import tables


def auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    return sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))


# Invented words of both moods in four scripts and languages, for the test only.
MOODS = {
    "en": ("lovely wonderful brilliant delightful cheerful", "dreadful horrible disgusting miserable shameful", "the film was at our town today and they said it"),
    "te": ("అద్భుతం సంతోషం ఆనందం బాగుంది", "దారుణం బాధాకరం చెత్త కోపం", "ఈ రోజు మన ఊరిలో సినిమా చూసి వారు చెప్పారు"),
    "ta": ("அருமை மகிழ்ச்சி சிறப்பு இனிமை", "மோசம் வருத்தம் கோபம் கேவலம்", "இன்று நம் ஊரில் படம் பார்த்து அவர்கள் சொன்னது"),
    "hi": ("शानदार खुशी बढ़िया सुंदर", "बेकार दुखद घटिया शर्मनाक", "आज हमारे शहर में फिल्म देखकर लोगों ने कहा"),
}


def test_verdict_of_a_planted_campaign(spark):
    # made up: seven trends of four days, in which people sometimes copy each other; in one, a few accounts do little else
    draw = random.Random(3)
    rows = []
    for trend in range(7):
        for i in range(400):
            staged = trend == 2 and draw.random() < 0.6
            copied = staged or draw.random() < 0.1
            text = f"copy {draw.randrange(5)} of {trend}" if copied else f"own words {trend} {i}"
            user = f"t{trend}u{draw.randrange(8 if staged else 150)}"
            rows.append((f"T{trend}", f"2020-01-0{1 + i % 4} 10:{draw.randrange(60)}:00", text, user, draw.randrange(9), draw.randrange(9) + 5 * staged))
    posts = spark.createDataFrame(rows, "sourcehashtag string, d string, content string, username string, likeCount long, retweetCount long").withColumn("date", F.to_timestamp("d"))
    batches = tables.scrape_batches(spark, sf_dir("sf0.001")).limit(0)
    verdicts = {r.sourcehashtag: r.verdict for r in authenticity.trend_authenticity(posts, batches).collect()}
    assert verdicts == {f"T{trend}": "inflated" if trend == 2 else "organic" for trend in range(7)}
    alone = authenticity.trend_authenticity(posts.where("sourcehashtag = 'T2'"), batches).collect()
    assert [r.verdict for r in alone] == ["organic"]
