"""Tables that jobs write beside their result, read back."""

import os

import pytest

from seqweave.plans import  read_jobs, sam_jobs
from seqweave.session import fresh_folder


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_rejects_and_headers(spark, folder):
    rejects, headers, short = (fresh_folder(spark, x) for x in "abc")
    read_jobs.read_fastq_files(spark, folder, rejects)
    assert spark.read.parquet(rejects).count() > 0
    sam_jobs.read_sam_files(spark, folder, headers, short)
    assert spark.read.parquet(headers).count() > 0 and spark.read.parquet(short).count() > 0
