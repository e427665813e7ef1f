import pytest

from stripeforge.llm.contamination import drop_contaminated, find_items

ITEMS = [(1, "Anna buys 12 apples and gives 3 apples to Tom, how many of the 12 apples does Anna still have?"),
         (2, "Which of these rivers flows through the largest number of countries before it reaches the sea?"),
         (3, "too short to search"), (4, None), (None, "an item that has no id but has more than eight words in it")]
FILLER = "Some ordinary prose stands before the passage and says nothing about it. "


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def found(spark, items, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r.doc_id, r.item_id): r.refilled for r in find_items(docs, items).collect()}


def test_copies_in_any_case_and_setting(spark, items):
    texts = [FILLER + ITEMS[0][1] + " " + FILLER, ITEMS[1][1].upper(), ITEMS[0][1].lower().replace(" ", "\n"),
             FILLER * 4000 + ITEMS[1][1], FILLER, None, "", ITEMS[1][1][:30]]
    assert found(spark, items, texts) == {(0, 1): False, (1, 2): False, (2, 1): False, (3, 2): False}


def test_refilled_slots_must_be_consistent(spark, items):
    other = "Maria buys 1,500 apples and gives 40 apples to Ivo, how many of the 1,500 apples does Maria still have?"
    mixed = "Maria buys 99 apples and gives 99 apples to Maria, how many of the 7 apples does Olga still have?"
    assert found(spark, items, [other, mixed, other + " " + ITEMS[0][1]]) == {(0, 1): True, (2, 1): False}


def test_two_values_may_become_the_same(spark):
    items = spark.createDataFrame([(1, "Tom has 3 apples and 5 pears in the basket that he takes to the market")],
                                  "item_id long, text string")
    assert found(spark, items, ["Anna has 4 apples and 4 pears in the basket that he takes to the market"]) == {(0, 1): True}


def test_exact_copies_of_items_full_of_names_or_figures_and_short_ones(spark):
    texts = ["Did Anna Lee, Tom Ray, Ivo Kern, Olga Marsh or Nina Falk write to Karl Otto Brandt", "What is the capital of France?",
             "Compute 12 + 7 - 5 * 3 + 9 - 2 + 8", "Which Of These Large Rivers Flows Through The Old Town Of Basel"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    assert found(spark, items, [FILLER + t + " " + FILLER for t in texts]) == {(i, i): False for i in range(4)}


def test_copies_with_changed_words(spark):
    texts = ["a farmer keeps brown hens behind the old barn and sells fresh eggs every morning",
             "a teacher puts apples into small boxes and every child takes apples home while the remaining apples stay at school"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    assert found(spark, items, [texts[0].replace("old", "odl"), texts[1].replace("apples", "oranges")]) == {
        (0, 0): False, (1, 1): False}


def test_lists_of_names_and_figures_do_not_match(spark):
    items = spark.createDataFrame([(1, "Anna Tom Maria Ivo Olga Karl Nina Paul Emma Otto 1 2 3 4 5 6 7 8")],
                                  "item_id long, text string")
    assert found(spark, items, ["Rosa Jan Mia Leo Ada Max Eva Tim Lea Ben 9 8 7 6 5 4 3 2"]) == {}


def test_dropping_keeps_other_rows_and_columns(spark, items):
    docs = spark.createDataFrame([(1, ITEMS[0][1], 5), (2, FILLER, 6), (None, FILLER, 7), (2, FILLER, 6)],
                                 "doc_id long, text string, item_id int")
    left = drop_contaminated(docs, items)
    assert left.columns == docs.columns
    assert sorted(r.item_id for r in left.collect()) == [6, 6, 7]
    assert drop_contaminated(docs.limit(0), items).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == 4
