import os
import shutil
import tempfile

import pytest

from seqweave.session import local_session


def data_root(scale: str) -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    s = local_session("seqweave-tests", cores="*", shuffle_partitions=8)
    ck = tempfile.mkdtemp(prefix="seqweave-test-ckpt-")
    s.sparkContext.setCheckpointDir(ck)
    yield s
    s.stop()
    shutil.rmtree(ck, ignore_errors=True)


@pytest.fixture(scope="session")
def data_folder():
    return data_root
