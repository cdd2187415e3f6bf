import io

import pytest
from pyspark import cloudpickle


class SelfContainedPickler(cloudpickle.Pickler):
    def reducer_override(self, obj):
        module_name = str(getattr(obj, "__module__", ""))
        assert module_name.startswith("tallyward.llm") or not module_name.startswith(
            "tallyward"
        ), obj
        return super().reducer_override(obj)


@pytest.fixture(autouse=True)
def self_contained_tasks(monkeypatch):
    """Fail if a pickled task references a tallyward module that executors would have to import."""

    def dumps(obj, protocol=None):
        SelfContainedPickler(buffer := io.BytesIO(), protocol).dump(obj)
        return buffer.getvalue()

    monkeypatch.setattr(cloudpickle, "dumps", dumps)
