"""Scaled features, usage segments and lookalikes."""
