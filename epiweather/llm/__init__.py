"""Operators that turn a crawled text corpus into training data.

Each module holds one operator: reading and writing web archives, scoring
toxicity, language and fluency, quality rules, line and document
de-duplication, embedding de-duplication, mixing sources and packing token
sequences. ``jobs`` applies them to a folder of tables. Nothing outside this
package depends on it.
"""
