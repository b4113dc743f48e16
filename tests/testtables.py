"""Where the test tables lie."""

import os


def data_dir(name: str) -> str:
    """The folder of one table set inside ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
