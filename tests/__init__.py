"""Library test suite. Test data is read from the directory set in the TEST_DATA_DIR environment variable."""

import pytest

pytest.register_assert_rewrite("tests.support")
