"""Relational operators over keyed event streams and changelog tables."""
