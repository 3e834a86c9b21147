"""Low-cost approximations with known error bounds: sketches, heavy-hitter routes and sampling."""
