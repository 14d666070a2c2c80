"""What stored steps leave on disk."""

import glob
import os
import tempfile
import time

from fareway.llm.storage import FREE_SHUFFLE_FILES, stored


def test_storing_a_step_frees_its_shuffle_files(spark):
    folders = spark.sparkContext.getConf().get("spark.local.dir", os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()))

    def shuffle_files() -> set[str]:
        return {f for folder in folders.split(",") for f in glob.glob(f"{folder}/**/shuffle_*", recursive=True)}

    before, setting = shuffle_files(), spark.conf.get(FREE_SHUFFLE_FILES)
    assert stored(spark.range(1000).repartition(5, "id")).count() == 1000
    for _ in range(50):
        left = {f for f in shuffle_files() - before if f.endswith(".data") and os.path.getsize(f) > 1000}
        if not left:
            break
        time.sleep(0.1)
    assert not left and spark.conf.get(FREE_SHUFFLE_FILES) == setting
