"""Low-cost approximations with documented error bounds, based on sketches and samples."""
