"""Where the test tables are."""

from __future__ import annotations

import os


def scale_dir(name: str) -> str:
    """The folder of one scale, under the folder that TEST_DATA_DIR names."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
