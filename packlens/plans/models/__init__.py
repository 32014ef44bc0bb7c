"""Models for net revenue, lapse risk, pack recommendations and usage uplift."""
