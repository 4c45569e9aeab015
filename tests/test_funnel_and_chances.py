"""The user funnel and the chances of survival, on small made-up rows and on the test tables."""

from pyspark.sql import functions as F

from ferrite.plans import funnel, passengers
from ferrite.session import work_dir
from ferrite.sources import read_table
from tests.compare import assert_same, data_dir, duck


def test_visits_and_orders_do_not_multiply(spark):
    users = spark.createDataFrame([(1, "active"), (1, "active"), (1, "banned"), (2, "active"), (3, "idle"), (None, "idle")], "user_id long, user_state string")
    visits = spark.createDataFrame([(1, 2), (1, 3), (1, None), (2, 0), (9, 7), (None, 4)], "user_id long, visits int")
    purchases = spark.createDataFrame([(1,), (1,), (1,), (2,), (9,), (None,)], "user_id long")
    got = {r.user_state: tuple(r)[1:] for r in funnel.funnel_by_state(users, visits, purchases).collect()}
    assert got == {"active": (2, 1, 2, 5, 4, 0.8), "banned": (1, 1, 1, 5, 3, 0.6), "idle": (1, 0, 0, 0, 0, None)}


def test_funnel_from_text_files_equals_its_sql(spark):
    folder, path = data_dir("sf0.001"), work_dir(spark, "test-visits")
    read_table(spark, folder, "visits").select("user_id", "visits").write.csv(path)
    assert_same(funnel.user_funnel(spark, folder, path), duck(folder), funnel.USER_FUNNEL_BY_STATE_SQL)


def _chances(frame):
    return {r.passenger_id: r.survival_chance for r in passengers.survival_chances(frame).collect()}


def test_a_chance_never_learns_from_its_own_group(spark):
    people = read_table(spark, data_dir("sf0.01"), "passengers")
    before = _chances(people)
    turned = people.withColumn("survived", F.when(F.col("passenger_id") % 5 == 2, 1 - F.col("survived")).otherwise(F.col("survived")))
    after = _chances(turned)
    assert len(before) == people.count() and all(0 <= c <= 1 for c in before.values())
    assert all(abs(before[k] - after[k]) < 1e-12 for k in before if k % 5 == 2)
    assert any(abs(before[k] - after[k]) > 0.01 for k in before if k % 5 != 2)


def test_chances_are_as_good_as_the_rates_of_class_and_sex(spark):
    rows = read_table(spark, data_dir("sf0.01"), "passengers").collect()
    chances = _chances(read_table(spark, data_dir("sf0.01"), "passengers"))
    ours = plain = 0.0
    for fold in range(5):
        others = [r for r in rows if r.passenger_id % 5 != fold]
        rates = {}
        for kind in {(r.pclass, r.sex) for r in others}:
            alike = [r.survived for r in others if (r.pclass, r.sex) == kind]
            rates[kind] = sum(alike) / len(alike)
        for r in rows:
            if r.passenger_id % 5 == fold:
                ours += (chances[r.passenger_id] - r.survived) ** 2
                plain += (rates[r.pclass, r.sex] - r.survived) ** 2
    assert ours <= 1.05 * plain


def test_chances_of_lone_and_incomplete_passengers(spark):
    kind = "passenger_id long, survived int, pclass int, sex string, age double, fare double"
    assert _chances(spark.createDataFrame([(1, 1, 1, "male", None, None)], kind)) == {1: 0.5}
    odd = _chances(spark.createDataFrame([(1, 1, None, None, None, None), (2, 1, None, None, None, None), (-3, 0, 3, "female", 5.0, 7.0)], kind))
    assert len(odd) == 3 and odd[1] > odd[-3] > 0.5
