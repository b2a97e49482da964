"""Test suite. Enables pytest assertion rewriting for the helper modules."""

import pytest

pytest.register_assert_rewrite("tests.comparison", "tests.support")
