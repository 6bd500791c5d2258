"""Tests for the basketcast library."""
