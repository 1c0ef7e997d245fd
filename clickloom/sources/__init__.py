"""Reading the stored tables: the action table and its typed view, and the
records of the ad-click topic with their wire format."""
