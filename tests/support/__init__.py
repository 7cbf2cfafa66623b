"""Helpers for building test data and computing expected results independently of the library."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
