"""Tests for the packlens library."""
