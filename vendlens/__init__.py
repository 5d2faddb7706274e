"""vendlens: retail analytics for case-flavor vending stores, built on Spark DataFrames.

The library turns sale lines, a store-by-month equipment panel, a product
catalog and ZIP-area census extracts into answers about assortment and volume,
product tiers, what stores buy next, and how product mix varies with an area's
population.  Every operator is a function over DataFrames; nothing is printed.

Layout:
    sources    - typed table loading, ingestion jobs, basket text files
    functions  - column expressions (dates, text normalisation, distributions)
    operators  - reusable DataFrame operators (versions, ranking, ANOVA, GLMs,
                 beta regression, sequence mining, descriptive statistics)
    plans      - the analyses, each a function of (spark, source_dir)
    streaming  - continuous ingestion of sale lines
"""

__version__ = "0.1.0"
