"""Helpers for building input and comparing results."""

import pytest

pytest.register_assert_rewrite("tests.support.comparing")
