"""Executors get the operators' code with each task, so that the tests run from any
folder."""

from __future__ import annotations

from pyspark import cloudpickle

import salesmart.llm

cloudpickle.register_pickle_by_value(salesmart.llm)
