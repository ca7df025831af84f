"""Test suite for spanwise."""

import pytest

pytest.register_assert_rewrite("tests.support")
