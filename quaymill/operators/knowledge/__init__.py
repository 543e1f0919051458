"""Knowledge graphs of the entities mentioned in FAQ pages."""
