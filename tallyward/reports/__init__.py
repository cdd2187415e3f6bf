"""Reports over the feed, the published detail and the stored visits."""
