"""Stream jobs read a message table alike, whether it is one file or a folder of parts."""

import os
import shutil

import pytest

from moodweave.plans import streams


@pytest.fixture(scope="module")
def parts(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("emoji_lexicon", "lang_stopwords"):
        shutil.copy(os.path.join(sf0001, f"{name}.parquet"), root)
    spark.read.parquet(f"{sf0001}/post_messages.parquet").repartition(3).write.parquet(f"{root}/post_messages.parquet")
    return root


@pytest.mark.parametrize("job", [streams.read_post_stream, streams.label_posts_stream, streams.malformed_messages_stream])
def test_folder_tables_give_the_same_rows(spark, sf0001, parts, job):
    count = job(spark, parts).count()
    assert count == job(spark, sf0001).count() > 0
