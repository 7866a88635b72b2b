"""Tests for cohortmill."""
