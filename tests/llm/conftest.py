"""Makes the corpus builders importable and shares one corpus."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def docs():
    from corpus import documents

    return documents()


@pytest.fixture(scope="session")
def table(spark, docs):
    from corpus import frame

    return frame(spark, docs).cache()
