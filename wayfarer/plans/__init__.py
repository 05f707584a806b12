"""Named jobs over a lake folder: each takes a session and the folder holding the raw tables."""
