import bisect
import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from hailcast.sources import  fallback
from tests.conftest import rows


def test_faults_of_a_reachable_store_are_raised(spark, monkeypatch):
    def refuse(*_):
        spark.sparkContext._jvm.java.lang.Class.forName("no.such.Class")

    monkeypatch.setattr(fallback, "path_exists", refuse)
    with pytest.raises(Py4JJavaError):
        fallback.resolve_source(spark, "anywhere", None)
