"""Named reports and jobs over the feed and the star."""
