"""Tests for the training text preprocessing operators. All test texts are synthetic."""
