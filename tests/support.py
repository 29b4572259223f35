"""Where the tests find their tables."""

import os


def data_dir(name: str) -> str:
    """One table folder inside the folder that TEST_DATA_DIR names."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
