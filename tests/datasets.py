"""Where the test tables live: ``TEST_DATA_DIR`` holds sf0.001, sf0.01 and sf0.1."""

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)
