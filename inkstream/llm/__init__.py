"""Operators that prepare text corpora for language-model training, as Spark jobs over documents and pages."""

from inkstream.session import ship_code

ship_code()
