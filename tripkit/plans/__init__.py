"""Models, reports, checks and the runnable jobs built from them."""
