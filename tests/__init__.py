"""Tests for the fleetjolt library."""

import pytest

pytest.register_assert_rewrite("tests.builders", "tests.comparing")
